"""How far a forecast can be trusted: ranges, revisions, months still filling up, months unusually low."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthcast.functions.dates import first_of_month
from monthcast.operators.forecast import forecast_demand
from monthcast.operators.history import MONTH, count_by_month, filter_complete_months, latest_month
from monthcast.plans import datasets as D
from monthcast.plans import report as R
from monthcast.plans.config import DEFAULT_RUN, ForecastRun
from monthcast.sources.storage import materialize
from monthcast.sources.tables import TableSource, open_tables


def yearly_runs(history: DataFrame, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """What the run of each earlier year saw of a stacked history, moved forward to this run's dates by ``years_back``.

    ``history`` still holds the immature month, which differs from run to run.
    """
    runs_seeing_it = F.floor(F.months_between(F.lit(run.anchor_month), MONTH) / 12).cast("int")
    moved = history.withColumn("years_back", F.explode(F.sequence(F.lit(0), runs_seeing_it)))
    return R.without_immature_month(moved.withColumn(MONTH, F.add_months(MONTH, F.col("years_back") * 12)), run)


def forecast_ranges(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Every monthly forecast with the range that the method's misses of past years suggest.

    The job is rerun as of the same day of each earlier year. A run made ``n``
    years ago equals today's run on a history moved forward by ``n`` years, so
    all runs are one forecast with ``years_back`` as a further key. A miss is
    the actual over the forecast; ``low`` and ``high`` apply the 10th and 90th
    percentile of a series' misses in the same year of the horizon.
    """
    history = R.sectioned_history(spark, base_dir, run.with_(drop_immature_month=False))
    forecasts = materialize(
        forecast_demand(
            yearly_runs(history, run),
            ["years_back", *R.SERIES_KEYS],
            run.as_of,
            run.horizon,
            growth_keys=["years_back", *R.SEGMENT_KEYS],
            anchor_month=R.section_anchor_month(run),
        ).forecast.withColumn("horizon_year", (F.floor(F.months_between(MONTH, F.lit(run.horizon.start)) / 12) + 1).cast("int"))
    )
    actual = R.without_immature_month(history, run).select(*R.SERIES_KEYS, MONTH, "attendances")
    by_year = [*R.SERIES_KEYS, "horizon_year"]
    misses = (
        forecasts.where("years_back > 0 AND forecast > 0")
        .withColumn(MONTH, F.add_months(MONTH, F.col("years_back") * -12))
        .join(actual, [*R.SERIES_KEYS, MONTH])
        .withColumn("_miss", F.col("attendances") / F.col("forecast"))
        .groupBy(*by_year)
        .agg(F.count("_miss").alias("misses"), F.percentile("_miss", F.array(F.lit(0.1), F.lit(0.9))).alias("_range"))
    )
    return (
        forecasts.where("years_back = 0")
        .join(misses, by_year, "left")
        .select(
            *R.SERIES_KEYS,
            MONTH,
            "horizon_year",
            "forecast",
            F.coalesce("misses", F.lit(0)).cast("long").alias("misses"),
            (F.col("forecast") * F.col("_range")[0]).alias("low"),
            (F.col("forecast") * F.col("_range")[1]).alias("high"),
        )
    )


def forecast_revision(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, previous_as_of: date = date(2024, 9, 15)
) -> DataFrame:
    """How each forecast changed since the run on ``previous_as_of``, both over the tables as they are now.

    The earlier run's cut-off, anchors and immature month follow its own date.
    A series or month that only one run forecasts has NULL for the other.
    """
    previous_run = run.with_(as_of=previous_as_of)
    history = R.sectioned_history(spark, base_dir, run.with_(drop_immature_month=False))

    def forecast(of: ForecastRun, name: str) -> DataFrame:
        seen = R.without_immature_month(filter_complete_months(history, of.as_of), of)
        return R.long_forecast_from(R.sectioned_forecast_from(seen, of)).withColumnRenamed("forecast", name)

    both = forecast(previous_run, "previous").join(forecast(run, "current"), [*R.SERIES_KEYS, MONTH], "full")
    return both.withColumn("change", F.col("current") - F.col("previous"))


def low_month_windows(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, share: float = 0.5
) -> DataFrame:
    """Stretches of months below ``share`` of a series' median month: candidates for closure windows.

    Looks at the histories with nothing removed but incomplete months;
    admissions are summed to their stay band. A month without events between
    a series' first and last counts as 0.
    """
    whole = run.with_(exclude_years=(), ed_windows=(), satellite_windows=(), drop_immature_month=False)
    keys = R.SERIES_KEYS
    present = materialize(
        R.sectioned_history(spark, base_dir, whole, materialized=False)
        .groupBy("section", R.report_series().alias("series"), MONTH)
        .agg(F.sum("attendances").alias("attendances"))
    )
    span = present.groupBy(*keys).agg(F.min(MONTH).alias("_first"), F.max(MONTH).alias("_last"))
    months = (
        span.select(*keys, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias(MONTH))
        .join(present, [*keys, MONTH], "left")
        .fillna(0, ["attendances"])
    )
    typical = months.groupBy(*keys).agg(F.median("attendances").alias("typical"))
    low = months.join(typical, keys).where(F.col("attendances") < F.col("typical") * share)
    # Consecutive months keep the same distance to their rank among the low months.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(MONTH))
    return (
        low.withColumn("_stretch", F.year(MONTH) * 12 + F.month(MONTH) - rank)
        .groupBy(*keys, "_stretch")
        .agg(
            F.min(MONTH).alias("from_month"),
            F.max(MONTH).alias("to_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
            F.sum("attendances").cast("long").alias("attendances"),
            F.first("typical").alias("typical"),
        )
        .drop("_stretch")
    )


def quiet_series(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Series without a value in the month that their forecast should start from, because their events stopped before.

    Such a series is forecast from its seasonal means as if nothing had
    happened. It may have closed, been renamed, or lost its feed. ``last_year`` is what the
    twelve months up to its last one held, to tell a lost feed from a series that was always rare.
    """
    history = R.sectioned_history(spark, base_dir, run)
    latest = latest_month(history, R.SERIES_KEYS)
    segments = history.select(*R.SERIES_KEYS, "segment").distinct()
    quiet = segments.join(latest, R.SERIES_KEYS).withColumn("_start", R.section_anchor_month(run)).where("last_month < _start")
    return (
        history.select(*R.SERIES_KEYS, MONTH, "attendances")
        .join(quiet, R.SERIES_KEYS)
        .where(F.col(MONTH) > F.add_months("last_month", -12))
        .groupBy(*R.SERIES_KEYS, "last_month", F.col("next_month").alias("quiet_from"), "_start")
        .agg(F.sum("attendances").alias("last_year"))
        .withColumn("months", F.months_between("_start", "last_month").cast("int"))
        .select(*R.SERIES_KEYS, "last_month", "quiet_from", "months", "last_year")
    )


def ed_month_completion(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """What each main-ED month will reach once its late rows have arrived, from how earlier months filled up.

    Runs happen on the same day of every month. ``_age`` is the number of runs
    after a month's first that it takes to see a row. From one age to the next,
    all months old enough grow by one common ratio; a month's ``factor`` is the
    product of the ratios still ahead of it. Rows recorded before their
    arrival date are left out as mistyped.
    """
    t = open_tables(spark, base_dir)
    recorded = F.to_date("recorded_ts")
    recorded_month = F.trunc(recorded, "month")
    first_run = F.when(F.day(recorded) < run.as_of.day, recorded_month).otherwise(F.add_months(recorded_month, 1))
    run_month = first_of_month(run.as_of)
    rows = (
        t.ed_attendances.where(F.col("department_type").isNotNull() & (F.col("arrival_date") < F.lit(run_month)))
        .where(F.col("arrival_date") <= recorded)
        .withColumn("_run", first_run)
    )
    age = F.months_between("_run", MONTH).cast("int") - 1
    counts = materialize(
        count_by_month(rows, F.col("arrival_date"), ["department_type", "_run"], D.calendar(t), "recorded")
        .where(F.col(MONTH).isNotNull() & (F.col("_run") <= F.lit(run_month)))
        .withColumn("_age", F.greatest(age, F.lit(0)))
        .withColumn("_age_now", F.months_between(F.lit(run_month), MONTH).cast("int") - 1)
    )
    seen = counts.select("recorded", "_age_now", F.explode(F.sequence("_age", "_age_now")).alias("_age"))
    before = seen.where("_age < _age_now").groupBy("_age").agg(F.sum("recorded").alias("_before"))
    after = seen.where("_age > 0").groupBy((F.col("_age") - 1).alias("_age")).agg(F.sum("recorded").alias("_after"))
    # Without rows at the earlier age there is no ratio, and the month's factor does not change.
    ratios = before.join(after, "_age").select("_age", (F.col("_after") / F.col("_before")).alias("_ratio"))
    factors = ratios.select(F.explode(F.sequence(F.lit(0), "_age")).alias("_age_now"), "_ratio").groupBy("_age_now").agg(
        F.product("_ratio").alias("factor")
    )
    months = counts.groupBy("department_type", MONTH, "_age_now").agg(F.sum("recorded").cast("long").alias("recorded"))
    factor = F.coalesce("factor", F.lit(1.0))
    return months.join(factors, "_age_now", "left").select(
        "department_type", MONTH, "recorded", factor.alias("factor"), (F.col("recorded") * factor).alias("completed")
    )
