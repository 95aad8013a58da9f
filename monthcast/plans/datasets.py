"""The four datasets of the forecasting job: source counts, clean histories, forecasts.

Each dataset reads its source systems with declared schemas, dates every
event through the calendar, counts per source, month and key, and then
cleans and forecasts. Source filters are written on raw columns so that
they reach the Parquet scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.dates import event_date, first_of_month
from monthcast.functions.keys import fold_name
from monthcast.operators.forecast import ForecastResult, anchor_month_column, forecast_demand
from monthcast.operators.history import (
    MONTH,
    MonthWindow,
    attach_month,
    count_by_month,
    decode_codes,
    sum_days_by_month,
    tidy_history,
    union_by_name,
)
from monthcast.plans import config as C
from monthcast.plans.config import DEFAULT_RUN, ForecastRun
from monthcast.sources.counting import DAY, DailyCount, quoted
from monthcast.sources.storage import materialize
from monthcast.sources.tables import TableSource, Tables, open_tables


def calendar(t: Tables) -> DataFrame:
    """The reference calendar, reduced to the two columns the lookups use."""
    return t.date_dim.select("calendar_date", "month_start")


def in_history(raw: str, run: ForecastRun, timestamp: bool = False) -> tuple[str, ...]:
    """Conditions for events that can reach the clean history: dated before the run's month, outside excluded years.

    Stated on the raw date or timestamp column as plain range comparisons, so
    the scan can skip row groups (and date partitions) that hold only later
    or excluded events. The history drops the same rows again by month, so
    this only saves reading them.
    """

    def bound(d: date) -> str:
        return f"'{d.isoformat()}{' 00:00:00' if timestamp else ''}'"

    years = ((date(year, 1, 1), date(year + 1, 1, 1)) for year in run.exclude_years)
    return (
        f"{{{raw}}} < {bound(first_of_month(run.as_of))}",
        *(f"{{{raw}}} < {bound(start)} OR {{{raw}}} >= {bound(end)}" for start, end in years),
    )


def _rows(df: DataFrame, conditions: tuple[str, ...]) -> DataFrame:
    for condition in conditions:
        df = df.where(F.expr(quoted(condition, "`{}`".format)))
    return df


def _monthly(t: Tables, sources: dict[str, DataFrame], keys: list[str], counts: tuple[str, ...] = ("attendances",)) -> DataFrame:
    """Daily counts of several sources added up per source, month and key."""
    days = union_by_name([df.withColumn("source", F.lit(name)) for name, df in sources.items()])
    return sum_days_by_month(days, F.col(DAY), ["source", *keys], calendar(t), counts).select("source", MONTH, *keys, *counts)


# ---------------------------------------------------------------- main ED


def _months(bounds: tuple[str, str]) -> str:
    return "{{arrival_year_month}} BETWEEN '{}' AND '{}'".format(*bounds)


MAIN_CAMPUS = f"{{campus}} = '{C.ED_LEGACY_CAMPUS}'"
LEGACY_ED_MONTHS, LEGACY_AMBULANCE_MONTHS = _months(C.ED_LEGACY_MONTHS), _months(C.AMBULANCE_LEGACY_MONTHS)
LEGACY_AMBULANCE = f"{LEGACY_AMBULANCE_MONTHS} AND {{arrival_mode}} = '{C.AMBULANCE_LEGACY_MODE}'"
CURRENT_AMBULANCE = f"{{ambulance_arrival_ts}} > '{C.AMBULANCE_CURRENT_AFTER}'"


def _current_ed(t: Tables, run: ForecastRun, complete_only: bool, **what) -> DataFrame:
    """Daily counts of the current main-ED system."""
    where = (*(in_history("arrival_date", run) if complete_only else ()), *what.pop("where", ()))
    return t.count_days(DailyCount("ed_attendances", "{arrival_date}", where=where, **what))


def _legacy_ed(t: Tables, run: ForecastRun, complete_only: bool, *where: str, **what) -> DataFrame:
    """Daily counts of the legacy main-ED system at the main campus."""
    where = (*(in_history("arrival_ts", run, timestamp=True) if complete_only else ()), MAIN_CAMPUS, *where)
    return t.count_days(DailyCount("ed_legacy_attendances", "CAST({arrival_ts} AS DATE)", where=where, **what))


def _ed_days(t: Tables, run: ForecastRun, complete_only: bool) -> dict[str, DataFrame]:
    """Daily main-ED attendances per department type, by system."""
    return {
        "current": _current_ed(t, run, complete_only, keys={"department_type": "{department_type}"}),
        "legacy": _legacy_ed(t, run, complete_only, LEGACY_ED_MONTHS).withColumn("department_type", F.lit(C.ED_LEGACY_TYPE)),
    }


def _ed_events(t: Tables, run: ForecastRun) -> DataFrame:
    """Main ED attendances of both systems that can reach the clean history: ``source, department_type, _date, recorded_ts`` (NULL for the legacy system)."""
    current = _rows(t.ed_attendances, in_history("arrival_date", run)).select(
        F.lit("current").alias("source"), "department_type", F.col("arrival_date").alias("_date"), "recorded_ts"
    )
    legacy = _rows(t.ed_legacy_attendances, (*in_history("arrival_ts", run, timestamp=True), MAIN_CAMPUS, LEGACY_ED_MONTHS)).select(
        F.lit("legacy").alias("source"),
        F.lit(C.ED_LEGACY_TYPE).alias("department_type"),
        event_date("arrival_ts").alias("_date"),
        F.lit(None).cast("timestamp_ntz").alias("recorded_ts"),
    )
    return current.unionByName(legacy)


def ed_monthly_counts(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, complete_only: bool = False
) -> DataFrame:
    """Main ED attendances per source system, month and department type, before cleaning.

    ``current`` is every row of the current system, dated by arrival date.
    With ``complete_only`` the scans skip events that cannot reach the clean
    history (see :func:`in_history`).
    ``legacy`` is the legacy system from 2011-01 to 2017-11 (by its
    year-month text) at the main campus, dated by arrival time, all type 01.
    """
    t = open_tables(spark, base_dir)
    return _monthly(t, _ed_days(t, run, complete_only), ["department_type"])


def ed_histories_before_and_now(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun, previous_as_of: date
) -> tuple[DataFrame, DataFrame]:
    """The main-ED history as a run on ``previous_as_of`` saw it, and as ``run`` sees it, from one pass over each table.

    The earlier run saw only current-system rows recorded before its date.
    """
    t = open_tables(spark, base_dir)
    seen = F.col("recorded_ts") < F.lit(previous_as_of.isoformat()).cast("timestamp_ntz")
    events = _ed_events(t, run)
    counts = materialize(
        count_by_month(
            events,
            F.col("_date"),
            ["source", "department_type"],
            calendar(t),
            counts={"attendances": F.lit(True), "before": (F.col("source") == "legacy") | seen},
        )
    )
    previous = run.with_(as_of=previous_as_of)
    return (
        _tidy_ed(counts.where("before > 0").drop("attendances"), previous, value_col="before"),
        _tidy_ed(counts.drop("before"), run),
    )


def _tidy_ed(counts: DataFrame, run: ForecastRun, apply_windows: bool = True, value_col: str = "attendances") -> DataFrame:
    return tidy_history(
        counts,
        ["department_type"],
        run.as_of,
        value_col=value_col,
        exclude_year_list=run.exclude_years,
        windows=run.ed_windows if apply_windows else (),
        constants={"site": C.MAIN_ED_SITE},
    )


def ed_history(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, apply_windows: bool = True
) -> DataFrame:
    """Clean monthly history per department type at the main ED.

    Columns ``department_type, site, month_start, moy, attendances``.
    """
    return _tidy_ed(ed_monthly_counts(spark, base_dir, run, complete_only=True), run, apply_windows)


def ed_daily_counts(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Main ED attendances of both systems per ``day`` and department type, for days that can reach the clean history."""
    days = union_by_name(list(_ed_days(open_tables(spark, base_dir), run, complete_only=True).values()))
    return days.groupBy(DAY, "department_type").agg(F.sum("attendances").alias("attendances"))


def ed_history_from_days(daily: DataFrame, t: Tables, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """The clean monthly history of :func:`ed_history` from daily counts."""
    return _tidy_ed(attach_month(daily, F.col("day"), calendar(t)), run)


# ---------------------------------------------------------------- satellite sites


def satellite_monthly_counts(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, complete_only: bool = False
) -> DataFrame:
    """Treatment-centre and minor-injury attendances per source, month, type and site.

    Site codes are decoded by exact comparison; any other code gives a NULL
    site, which the history later drops.
    """
    t = open_tables(spark, base_dir)

    def count(table: str, *where: str, **keys: str) -> DataFrame:
        where = (*(in_history("arrival_date", run) if complete_only else ()), *where)
        return t.count_days(DailyCount(table, "{arrival_date}", keys, where))

    legacy = count("miu_legacy_attendances", f"{{arrival_date}} >= '{C.MIU_LEGACY_FROM}'", site_code="{site_code}")
    days = {
        "utc": count("utc_attendances", department_type="{department_type}").withColumn("site", F.lit(C.UTC_SITE)),
        "miu": count("miu_attendances", department_type="{department_type}", site_code="{site_code}").withColumn(
            "site", decode_codes("site_code", C.MIU_SITE_CODES)
        ),
        "miu_legacy": legacy.withColumn("department_type", F.lit(C.MIU_LEGACY_TYPE)).withColumn(
            "site", decode_codes("site_code", C.MIU_LEGACY_SITE_CODES)
        ),
    }
    return _monthly(t, days, ["department_type", "site"])


def satellite_history(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, apply_windows: bool = True
) -> DataFrame:
    """Clean monthly history per department type and satellite site."""
    return tidy_history(
        satellite_monthly_counts(spark, base_dir, run, complete_only=True),
        ["department_type", "site"],
        run.as_of,
        exclude_year_list=run.exclude_years,
        windows=run.satellite_windows if apply_windows else (),
    )


# ---------------------------------------------------------------- ambulance arrivals


def ambulance_monthly_counts(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, complete_only: bool = False
) -> DataFrame:
    """Ambulance arrivals at the main ED per source system and month, before cleaning.

    ``current`` rows have an ambulance time after 2022-06-01 23:59:59 and are
    dated by arrival date; ``legacy`` rows are arrival mode 1 at the main
    campus from 2011-01 to 2022-06. Both are kept where they overlap.
    """
    t = open_tables(spark, base_dir)
    arrivals = {"counts": {"arrivals": "1 = 1"}}
    days = {
        "current": _current_ed(t, run, complete_only, where=(CURRENT_AMBULANCE,), **arrivals),
        "legacy": _legacy_ed(t, run, complete_only, LEGACY_AMBULANCE, **arrivals),
    }
    return _monthly(t, days, [], ("arrivals",))


def ambulance_history(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Clean monthly history of ambulance arrivals as the single series ``'Ambulance'``."""
    return tidy_history(
        ambulance_monthly_counts(spark, base_dir, run, complete_only=True),
        [],
        run.as_of,
        value_col="arrivals",
        exclude_year_list=run.exclude_years,
        constants={"series": C.AMBULANCE_SERIES},
    )


def main_ed_and_ambulance_counts(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, complete_only: bool = False
) -> DataFrame:
    """Main ED attendances and ambulance arrivals counted in one pass over each ED system.

    Columns ``source, month_start, department_type, attendances, arrivals``.
    ``attendances`` counts the rows :func:`ed_monthly_counts` counts and
    ``arrivals`` those :func:`ambulance_monthly_counts` counts; the legacy scan
    reads the union of both source windows once instead of twice.
    """
    t = open_tables(spark, base_dir)
    # Either window of months; both conditions below are stricter.
    either = f"{LEGACY_ED_MONTHS} OR {LEGACY_AMBULANCE_MONTHS}"
    days = {
        "current": _current_ed(
            t,
            run,
            complete_only,
            keys={"department_type": "{department_type}"},
            counts={"attendances": "1 = 1", "arrivals": CURRENT_AMBULANCE},
        ),
        "legacy": _legacy_ed(
            t, run, complete_only, either, counts={"attendances": LEGACY_ED_MONTHS, "arrivals": LEGACY_AMBULANCE}
        ).withColumn("department_type", F.lit(C.ED_LEGACY_TYPE)),
    }
    return _monthly(t, days, ["department_type"], ("attendances", "arrivals"))


def main_ed_and_ambulance_history(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, ed_section: int = 1, ambulance_section: int = 3
) -> DataFrame:
    """The clean main-ED and ambulance histories in one plan: ``section, key, month_start, moy, attendances``.

    Both come from one shared count of the ED systems (each table is read
    once). Each count row is unpivoted into its ED row (key: department type)
    and its ambulance row (key: the ambulance series) and the two are cleaned
    together, so no filter differs between them and nothing forces a second
    scan. The department-type window applies to the ED section only.
    """
    both = main_ed_and_ambulance_counts(spark, base_dir, run, complete_only=True)
    unpivoted = both.select(
        "source",
        "month_start",
        F.explode(
            F.array(
                F.struct(
                    F.lit(ed_section).alias("section"),
                    F.col("department_type").alias("key"),
                    F.col("attendances").alias("value"),
                ),
                F.struct(
                    F.lit(ambulance_section).alias("section"),
                    F.lit(C.AMBULANCE_SERIES).alias("key"),
                    F.col("arrivals").alias("value"),
                ),
            )
        ).alias("r"),
    ).select("source", "month_start", "r.*")
    windows = [
        MonthWindow("key", w.value, w.first_month, w.last_month, where=(("section", ed_section),))
        for w in run.ed_windows
    ]
    return tidy_history(
        unpivoted.filter(F.col("value") > 0),
        ["section", "key"],
        run.as_of,
        value_col="value",
        exclude_year_list=run.exclude_years,
        windows=windows,
    )


# ---------------------------------------------------------------- admissions


#: The admission-cohort rules on the episode itself. A NULL comparison drops the row; a NULL unit flag is kept.
EPISODE_RULES = {
    "first episode": f"{{first_episode}} = '{C.FIRST_EPISODE_FLAG}'",
    "admitted after 2013-03-31": f"{{admit_ts}} > '{C.ADMISSIONS_AFTER}'",
    "not elective": f"{{admission_method}} <> '{C.ELECTIVE_METHOD}'",
    "ordinary or not discharged": f"{{patient_class}} = '{C.ORDINARY_ADMISSION_CLASS}' OR {{discharge_ts}} IS NULL",
    "main site": f"{{start_site}} = '{C.MAIN_HOSPITAL_SITE}'",
    "unit flag": "{{unit_flag}} IS NULL OR {{unit_flag}} NOT IN ({})".format(", ".join(f"'{flag}'" for flag in C.EXCLUDED_UNIT_FLAGS)),
}


def acute_specialty() -> Column:
    """Whether the national specialty is known and acute."""
    national = F.col("national_specialty")
    return national.isNotNull() & ~national.isin(list(C.EXCLUDED_NATIONAL_SPECIALTIES))


def cohort_rules() -> list[tuple[str, Column]]:
    """The admission-cohort rules in order, as (label, predicate) pairs."""
    rules = [(label, F.expr(quoted(sql, "`{}`".format))) for label, sql in EPISODE_RULES.items()]
    return [*rules[:-1], ("acute national specialty", acute_specialty()), rules[-1]]


def episodes_with_specialty(t: Tables) -> DataFrame:
    """Episodes with the national specialty of their local specialty (NULL when unmapped)."""
    spec = t.specialty_map.select("local_specialty", "national_specialty")
    return t.inpatient_episodes.join(spec, "local_specialty", "left")


def stay_band(length_of_stay: str = "length_of_stay") -> Column:
    """``'0 Day LoS'`` for a stay of ``'0'`` days, else ``'1+ Day LoS'`` (NULL included)."""
    return F.when(F.col(length_of_stay).cast("string") == "0", F.lit(C.ZERO_DAY_BAND)).otherwise(
        F.lit(C.ONE_PLUS_DAY_BAND)
    )


#: Tells the bands apart in a source's own count. Both values are of one length, since databases pad the shorter one.
SAME_DAY_OR_LONGER = "CASE WHEN {length_of_stay} = '0' THEN '0' ELSE '1' END"


def cohort_episodes(t: Tables, run: ForecastRun, complete_only: bool) -> DataFrame:
    """The whole episode rows that count as non-elective admissions at the main hospital."""
    kept = _rows(episodes_with_specialty(t), in_history("admit_ts", run, timestamp=True) if complete_only else ())
    for _, rule in cohort_rules():
        kept = kept.filter(rule)
    return kept


def admissions_cohort(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, complete_only: bool = False
) -> DataFrame:
    """Episodes counting as non-elective admissions at the main hospital.

    One row per kept episode row (repeats kept) with its admission month
    (through the calendar), specialty name, national specialty and stay band.
    """
    t = open_tables(spark, base_dir)
    dated = attach_month(cohort_episodes(t, run, complete_only), event_date("admit_ts"), calendar(t))
    return dated.select(
        "episode_id", "month_start", "specialty", "national_specialty", stay_band().alias("stay_band")
    )


def admissions_monthly_counts(
    spark: SparkSession,
    base_dir: TableSource,
    run: ForecastRun = DEFAULT_RUN,
    fold_names: bool = False,
    complete_only: bool = False,
) -> DataFrame:
    """Non-elective admissions per month, specialty name and stay band, before cleaning.

    With ``fold_names`` the specialty is replaced by ``folded``: the name with
    trailing spaces removed and lower-cased, so spelling variants pool.
    """
    t = open_tables(spark, base_dir)
    counts = admissions_days(t, run, complete_only, SAME_DAY_OR_LONGER).withColumn("stay_band", stay_band())
    name = "specialty"
    if fold_names:
        counts = counts.withColumn("folded", fold_name("specialty"))
        name = "folded"
    return sum_days_by_month(counts, F.col(DAY), [name, "stay_band"], calendar(t), ["admissions"])


def admissions_days(t: Tables, run: ForecastRun, complete_only: bool, stay: str = "{length_of_stay}") -> DataFrame:
    """Non-elective admissions per day, specialty name and length of stay, or what the SQL in ``stay`` makes of it.

    Specialties are looked up for the counts, not for every episode.
    """
    where = (*(in_history("admit_ts", run, timestamp=True) if complete_only else ()), *EPISODE_RULES.values())
    keys = {"specialty": "{specialty}", "local_specialty": "{local_specialty}", "length_of_stay": stay}
    days = t.count_days(DailyCount("inpatient_episodes", "CAST({admit_ts} AS DATE)", keys, where, {"admissions": "1 = 1"}))
    national = t.specialty_map.select("local_specialty", "national_specialty")
    return days.join(national, "local_specialty").where(acute_specialty())


def admissions_history(
    spark: SparkSession,
    base_dir: TableSource,
    run: ForecastRun = DEFAULT_RUN,
    fold_names: bool = False,
    apply_windows: bool = True,
) -> DataFrame:
    """Clean monthly history per specialty (or folded name) and stay band.

    The still-incomplete month of the 1+ day band is removed first.
    """
    counts = admissions_monthly_counts(spark, base_dir, run, fold_names, complete_only=True)
    return admissions_history_from(counts, run, "folded" if fold_names else "specialty", apply_windows)


def admissions_history_from(
    counts: DataFrame, run: ForecastRun = DEFAULT_RUN, name: str = "specialty", apply_windows: bool = True
) -> DataFrame:
    """The clean history of :func:`admissions_history` from monthly counts."""
    return tidy_history(
        counts,
        [name, "stay_band"],
        run.as_of,
        value_col="admissions",
        exclude_year_list=run.exclude_years,
        windows=run.admissions_windows if apply_windows else (),
    )


def admissions_band_history(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """The admissions history rolled up from specialty to stay band."""
    hist = admissions_history(spark, base_dir, run)
    return hist.groupBy("stay_band", "month_start").agg(
        F.first("moy").alias("moy"), F.sum("attendances").cast("long").alias("attendances")
    ).select("stay_band", "month_start", F.col("moy").cast("int"), "attendances")


def admissions_anchor(run: ForecastRun) -> Column | date:
    """Anchor month of each admissions series: the 1+ day band may start from an earlier month."""
    return anchor_month_column(run.anchor_month, [({"stay_band": C.ONE_PLUS_DAY_BAND}, run.admissions_one_plus_anchor)])


# ---------------------------------------------------------------- forecasts

ED_KEYS = ["department_type", "site"]
SATELLITE_KEYS = ["department_type", "site"]
AMBULANCE_KEYS = ["series"]
ADMISSIONS_KEYS = ["specialty", "stay_band"]


def ed_forecast_from(history: DataFrame, run: ForecastRun = DEFAULT_RUN) -> ForecastResult:
    """The main-ED forecast rule (per department type, growth per series) on a given history."""
    return forecast_demand(history, ED_KEYS, run.as_of, run.horizon)


def satellite_forecast_from(history: DataFrame, run: ForecastRun = DEFAULT_RUN) -> ForecastResult:
    """The satellite-site forecast rule (per type and site, growth per series) on a given history."""
    return forecast_demand(history, SATELLITE_KEYS, run.as_of, run.horizon)


def ambulance_forecast_from(history: DataFrame, run: ForecastRun = DEFAULT_RUN) -> ForecastResult:
    """The ambulance forecast rule (one series) on a given history."""
    return forecast_demand(history, AMBULANCE_KEYS, run.as_of, run.horizon)


def admissions_forecast_from(
    history: DataFrame, run: ForecastRun = DEFAULT_RUN, pooled: bool = True, name: str = "specialty"
) -> ForecastResult:
    """Admissions per specialty and stay band; growth pooled per band unless ``pooled`` is off."""
    keys = [name, "stay_band"]
    return forecast_demand(
        history,
        keys,
        run.as_of,
        run.horizon,
        growth_keys=["stay_band"] if pooled else keys,
        anchor_month=admissions_anchor(run),
    )


# The forecasts below checkpoint the clean history first: it is small (one
# row per series and month) and feeds both the seasonal profile and the
# growth estimate, so the event tables behind it are scanned once.


def ed_forecast(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> ForecastResult:
    """Main-ED attendances per department type over the horizon, from both ED systems."""
    return ed_forecast_from(materialize(ed_history(spark, base_dir, run)), run)


def satellite_forecast(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> ForecastResult:
    """Satellite-site attendances per department type and site over the horizon, from three sources."""
    return satellite_forecast_from(materialize(satellite_history(spark, base_dir, run)), run)


def ambulance_forecast(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> ForecastResult:
    """Ambulance arrivals at the main ED over the horizon, from both ED systems."""
    return ambulance_forecast_from(materialize(ambulance_history(spark, base_dir, run)), run)


def admissions_forecast(
    spark: SparkSession,
    base_dir: TableSource,
    run: ForecastRun = DEFAULT_RUN,
    pooled: bool = True,
    fold_names: bool = False,
) -> ForecastResult:
    """Non-elective admissions per specialty (or folded name) and stay band over the horizon."""
    name = "folded" if fold_names else "specialty"
    history = materialize(admissions_history(spark, base_dir, run, fold_names=fold_names))
    return admissions_forecast_from(history, run, pooled, name)


def admissions_forecast_own_growth(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Admissions per specialty and stay band with growth estimated per series, not per band."""
    return admissions_forecast(spark, base_dir, run, pooled=False).forecast


def admissions_forecast_folded_names(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Admissions forecast with specialty names that differ only in case or trailing spaces pooled."""
    return admissions_forecast(spark, base_dir, run, fold_names=True).forecast
