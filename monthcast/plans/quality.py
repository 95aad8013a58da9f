"""Data-quality checks on the source extracts and on what the cleaning removes.

Each check is one aggregate over the tables it reads: a scan, a partial
aggregate per task and a small shuffle of partial results.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthcast.functions.dates import add_months, event_date, first_of_month
from monthcast.functions.keys import fold_name, series_label
from monthcast.operators.history import MONTH, decode_codes, union_by_name, window_matches
from monthcast.plans import config as C
from monthcast.plans import datasets as D
from monthcast.plans.config import DEFAULT_RUN, ForecastRun
from monthcast.sources.storage import materialize
from monthcast.sources.tables import TableSource, Tables, open_tables


def event_dates(t: Tables) -> dict[str, Column]:
    """The column that dates the events of each event table."""
    return {
        "ed_attendances": F.col("arrival_date"),
        "ed_legacy_attendances": event_date("arrival_ts"),
        "utc_attendances": F.col("arrival_date"),
        "miu_attendances": F.col("arrival_date"),
        "miu_legacy_attendances": F.col("arrival_date"),
        "inpatient_episodes": event_date("admit_ts"),
    }


def calendar_unmatched_events(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Per event table: all rows, rows with a NULL date, and dated rows the calendar lacks."""
    t = open_tables(spark, base_dir)
    cal = t.date_dim.select(F.col("calendar_date").alias("_cal_date"))
    parts = []
    for name, dt in event_dates(t).items():
        dated = t[name].select(dt.alias("_date")).join(cal, F.col("_date") == F.col("_cal_date"), "left")
        parts.append(
            dated.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("_date").isNull()).alias("null_date"),
                F.count_if(F.col("_date").isNotNull() & F.col("_cal_date").isNull()).alias("unmatched"),
            ).select(F.lit(name).alias("table_name"), "rows", "null_date", "unmatched")
        )
    return union_by_name(parts)


def rows_after_cutoff(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Per event table: rows dated in the incomplete run month, and rows dated after it."""
    t = open_tables(spark, base_dir)
    this_month = first_of_month(run.as_of)
    next_month = add_months(this_month, 1)
    parts = []
    for name, dt in event_dates(t).items():
        parts.append(
            t[name]
            .select(dt.alias("_date"))
            .agg(
                F.count_if((F.col("_date") >= F.lit(this_month)) & (F.col("_date") < F.lit(next_month))).alias(
                    "current_month"
                ),
                F.count_if(F.col("_date") >= F.lit(next_month)).alias("later"),
            )
            .select(F.lit(name).alias("table_name"), "current_month", "later")
        )
    return union_by_name(parts)


def count_repeats(df: DataFrame, identity: Sequence[str] | None = None) -> DataFrame:
    """One row: ``rows``, ``distinct_rows`` (NULLs equal) and ``repeated = rows - distinct_rows``.

    One grouping gives both numbers: the groups are the distinct rows and
    their sizes add up to all rows. The grouping combines copies map-side, so
    however many copies one row has, each task ships it once. ``identity``
    names columns that determine a whole row (a row id under which rows are
    copies); grouping on them alone gives the same count and shuffles only
    the id.
    """
    group = list(identity) if identity else df.columns
    per_row = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_copies"))
    total = F.coalesce(F.sum("_copies").cast("long"), F.lit(0))
    return per_row.agg(total.alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).withColumn(
        "repeated", F.col("rows") - F.col("distinct_rows")
    )


def duplicate_event_rows(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, trust_identity: bool = True
) -> DataFrame:
    """Per event table: rows, distinct rows over all columns and the repeats.

    With ``trust_identity`` (the default) distinct rows are counted on each
    table's identity column, which the extracts promise determines the whole
    row; otherwise on all columns.
    """
    t = open_tables(spark, base_dir)
    parts = []
    for name in event_dates(t):
        identity = [C.ROW_IDENTITY[name]] if trust_identity else None
        parts.append(
            count_repeats(t[name], identity).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "repeated")
        )
    return union_by_name(parts)


def unmapped_site_codes(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Raw minor-injury site codes that decode to no site, with the rows they lose."""
    t = open_tables(spark, base_dir)
    miu = t.miu_attendances.select(
        F.lit("miu").alias("source"), "site_code", decode_codes("site_code", C.MIU_SITE_CODES).alias("_site")
    )
    legacy = t.miu_legacy_attendances.filter(F.col("arrival_date") >= F.lit(C.MIU_LEGACY_FROM)).select(
        F.lit("miu_legacy").alias("source"),
        "site_code",
        decode_codes("site_code", C.MIU_LEGACY_SITE_CODES).alias("_site"),
    )
    return (
        miu.unionByName(legacy)
        .filter(F.col("_site").isNull())
        .groupBy("source", "site_code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def unmapped_specialties(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Local specialty codes with no national specialty, so their admissions never count."""
    t = open_tables(spark, base_dir)
    per_code = t.inpatient_episodes.groupBy("local_specialty").agg(F.count(F.lit(1)).alias("rows"))
    spec = t.specialty_map.select("local_specialty", "national_specialty", F.lit(True).alias("_mapped"))
    joined = per_code.join(spec, "local_specialty", "left")
    return joined.filter(F.col("national_specialty").isNull()).select(
        "local_specialty",
        F.when(F.col("_mapped").isNull(), F.lit("no_map")).otherwise(F.lit("null_national")).alias("reason"),
        "rows",
    )


def specialty_name_variants(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Specialty names that differ only in case or trailing spaces (separate series)."""
    t = open_tables(spark, base_dir)
    per_name = (
        t.inpatient_episodes.filter(F.col("specialty").isNotNull())
        .groupBy("specialty")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("folded", fold_name("specialty"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return per_name.withColumn("_n", spellings).filter(F.col("_n") > 1).select("folded", "specialty", "rows")


def legacy_month_text_mismatch(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Legacy ED rows whose year-month text (used to select) disagrees with their arrival time."""
    t = open_tables(spark, base_dir)
    ts_month = F.date_format("arrival_ts", "yyyyMM")
    return (
        t.ed_legacy_attendances.filter(
            F.col("arrival_year_month").isNull() | (F.col("arrival_year_month") != ts_month)
        )
        .groupBy("arrival_year_month")
        .agg(F.count(F.lit(1)).alias("mismatched"))
    )


def source_overlap_months(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Months in which two or more source systems count the same series."""
    both = materialize(D.main_ed_and_ambulance_counts(spark, base_dir, run))
    ed = both.filter(F.col("department_type").isNotNull() & (F.col("attendances") > 0))
    sat = D.satellite_monthly_counts(spark, base_dir, run).filter(
        F.col("department_type").isNotNull() & F.col("site").isNotNull()
    )
    amb = both.filter(F.col("arrivals") > 0)
    stacked = union_by_name(
        [
            ed.select(
                F.lit("ed").alias("dataset"),
                series_label("department_type", F.lit(C.MAIN_ED_SITE)).alias("series"),
                "source",
                MONTH,
                "attendances",
            ),
            sat.select(
                F.lit("satellite").alias("dataset"),
                series_label("department_type", "site").alias("series"),
                "source",
                MONTH,
                "attendances",
            ),
            amb.select(
                F.lit("ambulance").alias("dataset"),
                F.lit(C.AMBULANCE_SERIES).alias("series"),
                "source",
                MONTH,
                F.col("arrivals").alias("attendances"),
            ),
        ]
    )
    return (
        stacked.filter(F.col(MONTH).isNotNull())
        .groupBy("dataset", "series", MONTH)
        .agg(
            F.count_distinct("source").cast("int").alias("sources"),
            F.sum("attendances").cast("long").alias("attendances"),
        )
        .filter(F.col("sources") >= 2)
    )


def closure_window_removed(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """History months that the closure and immature-data windows remove, with their values."""
    ed = D.ed_history(spark, base_dir, run, apply_windows=False)
    sat = D.satellite_history(spark, base_dir, run, apply_windows=False)
    adm = D.admissions_history(spark, base_dir, run, apply_windows=False)
    parts = [
        ed.filter(window_matches(run.ed_windows)).select(
            F.lit("ed").alias("dataset"), series_label("department_type", "site").alias("series"), MONTH, "attendances"
        ),
        sat.filter(window_matches(run.satellite_windows)).select(
            F.lit("satellite").alias("dataset"),
            series_label("department_type", "site").alias("series"),
            MONTH,
            "attendances",
        ),
        adm.filter(window_matches(run.admissions_windows)).select(
            F.lit("admissions").alias("dataset"),
            series_label("specialty", "stay_band").alias("series"),
            MONTH,
            "attendances",
        ),
    ]
    return union_by_name(parts)


def admissions_cohort_funnel(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Episode rows remaining after each admission-cohort rule, applied in order.

    All steps are counted in one pass: each row carries the running AND of
    the rules, and one aggregate counts the rows still true at every step.
    """
    t = open_tables(spark, base_dir)
    rules = D.cohort_rules()
    counts = [F.count(F.lit(1)).alias("s0")]
    kept = F.lit(True)
    for i, (_, rule) in enumerate(rules, start=1):
        kept = kept & F.coalesce(rule, F.lit(False))
        counts.append(F.count_if(kept).alias(f"s{i}"))
    labels = ["all episodes"] + [label for label, _ in rules]
    one_row = D.episodes_with_specialty(t).agg(*counts)
    stack = ", ".join(f"{i}, '{labels[i]}', s{i}" for i in range(len(labels)))
    return one_row.selectExpr(f"stack({len(labels)}, {stack}) as (step, rule, rows)").select(
        F.col("step").cast("int"), "rule", F.col("rows").cast("long")
    )


# Lag buckets, in whole days from arrival to recording: (first day, last day).
RECORDING_LAG_BUCKETS = ((0, 0), (1, 1), (2, 7), (8, 30), (31, 60), (61, 120), (121, None))


def recording_lag_profile(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """How long current-system ED rows take to reach the warehouse, per department type.

    The lag is whole days from arrival date to recording. Per type and lag
    bucket: ``rows`` and ``cumulative_share``, the share of the type's
    rows recorded within the bucket's last day. It shows how much of the
    latest months is still missing at a run date, which is why the most
    recent month of a series can be too immature to anchor on.

    Only arrivals old enough to have shown the longest lag are counted: a
    recent one can only have been recorded soon. Dates before the system
    began, or after the row was recorded, are typing errors and left out.
    """
    t = open_tables(spark, base_dir)
    lag = F.datediff(F.to_date("recorded_ts"), F.col("arrival_date"))
    longest = RECORDING_LAG_BUCKETS[-1][0]
    counted = F.col("arrival_date").between(F.lit(C.ED_CURRENT_FROM), F.lit(run.as_of - timedelta(days=longest))) & (lag >= 0)
    bucket = None
    for lo, hi in RECORDING_LAG_BUCKETS:
        cond = lag >= lo if hi is None else lag.between(lo, hi)
        value = F.lit(lo)
        bucket = F.when(cond, value) if bucket is None else bucket.when(cond, value)
    per_bucket = (
        t.ed_attendances.filter(counted)
        .groupBy("department_type", bucket.alias("lag_days_from"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    to_col = None
    for lo, hi in RECORDING_LAG_BUCKETS:
        v = F.lit(hi).cast("int")
        to_col = F.when(F.col("lag_days_from") == lo, v) if to_col is None else to_col.when(F.col("lag_days_from") == lo, v)
    w_type = Window.partitionBy("department_type")
    w_running = w_type.orderBy("lag_days_from").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_bucket.select(
        "department_type",
        F.col("lag_days_from").cast("int").alias("lag_days_from"),
        to_col.alias("lag_days_to"),
        "rows",
        (F.sum("rows").over(w_running) / F.sum("rows").over(w_type)).alias("cumulative_share"),
    )
