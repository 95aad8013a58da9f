"""Monthly counts maintained from a growing event feed with Structured Streaming.

New event files in a feed folder are read as a stream, dated through the
calendar (a stream-static lookup) and counted per month and key. The
running totals live in the stream's state, which is small and bounded by
months x keys, so a row that arrives late simply adds to its month, however
old. Each micro-batch upserts the changed totals into a stored table.

The store is a log of upserts, one folder per micro-batch, and the current
value of a key is its row from the latest batch. Every so many batches one
holds all totals, and readers start from the latest of those, so a read does not
slow down as the log grows; older folders may be removed by whoever keeps the
store. Replaying a micro-batch after a failure rewrites its own folder with the
same totals, and the checkpoint records which files were read, so a restart
after a stop resumes without losing or double-counting rows.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from monthcast.operators.history import MONTH, attach_month, decode_codes
from monthcast.plans.config import MIU_SITE_CODES, UTC_SITE
from monthcast.sources.schemas import ED_ATTENDANCES, MIU_ATTENDANCES, UTC_ATTENDANCES
from monthcast.sources.tables import TableSource, open_tables


#: One in so many micro-batches stores all totals instead of only the changed ones.
WHOLE_EVERY = 20


def _upsert_batch(store_dir: str, keys: Sequence[str], value_name: str, whole_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(MONTH, *keys, F.col(value_name).cast("long").alias(value_name))
        whole = int(batch_id % whole_every == whole_every - 1)
        if whole:
            types = [batch.schema[k].dataType for k in keys]
            before = _latest(_read_log(batch.sparkSession, store_dir, keys, types, value_name, batch_id), keys, value_name)
            tagged = before.withColumn("_new", F.lit(0)).unionByName(out.withColumn("_new", F.lit(1)))
            out = tagged.groupBy(MONTH, *keys).agg(F.max_by(value_name, "_new").alias(value_name))
        out.write.mode("overwrite").parquet(posixpath.join(store_dir, f"whole={whole}", f"batch_id={batch_id}"))

    return write


def read_feed(spark: SparkSession, feed_dir: str, schema: T.StructType, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """A folder that receives event files, as a stream.

    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is
    worked off in several batches and a failure repeats only one of them.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_dir)


def start_monthly_counts(
    events: DataFrame,
    event_date: Column,
    keys: Sequence[str],
    calendar: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    value_name: str = "attendances",
    available_now: bool = True,
    whole_every: int = WHOLE_EVERY,
) -> StreamingQuery:
    """Starts counting a stream of ``events`` and returns the running query.

    With ``available_now`` the query processes every file present and stops,
    which suits scheduled runs; otherwise it keeps polling for new files.
    """
    dated = attach_month(events, event_date, calendar)
    counts = dated.groupBy(MONTH, *keys).agg(F.count(F.lit(1)).alias(value_name))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_upsert_batch(store_dir, keys, value_name, whole_every))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _read_log(
    spark: SparkSession,
    store_dir: str,
    keys: Sequence[str],
    key_types: Sequence[T.DataType],
    value_name: str,
    before: int | None = None,
) -> DataFrame:
    """The stored rows from the latest whole batch on, optionally only of batches before one."""
    schema = T.StructType(
        [T.StructField(MONTH, T.DateType())]
        + [T.StructField(k, t) for k, t in zip(keys, key_types, strict=True)]
        + [T.StructField(value_name, T.LongType()), T.StructField("whole", T.IntegerType()), T.StructField("batch_id", T.LongType())]
    )
    try:
        log = spark.read.schema(schema).parquet(store_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # No micro-batch has produced counts yet: the store is empty.
        return spark.createDataFrame([], schema)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    start = log.where("whole = 1").agg(F.max("batch_id")).first()[0]
    return log if start is None else log.where(F.col("batch_id") >= start)


def _latest(log: DataFrame, keys: Sequence[str], value_name: str) -> DataFrame:
    latest = log.groupBy(MONTH, *keys).agg(F.max_by(value_name, "batch_id").alias(value_name))
    return latest.select(MONTH, *keys, value_name)


def read_count_store(
    spark: SparkSession,
    store_dir: str,
    keys: Sequence[str],
    key_types: Sequence[T.DataType],
    value_name: str = "attendances",
) -> DataFrame:
    """Current totals: for each month and key, its value from the latest micro-batch."""
    return _latest(_read_log(spark, store_dir, keys, key_types, value_name), keys, value_name)


def update_monthly_counts(
    events: DataFrame,
    event_date: Column,
    keys: Sequence[str],
    key_types: Sequence[T.DataType],
    base_dir: TableSource,
    work_dir: str,
    value_name: str = "attendances",
    whole_every: int = WHOLE_EVERY,
) -> DataFrame:
    """Brings monthly counts of a stream of ``events`` up to date and returns the current totals.

    Events are dated by ``event_date`` through the calendar of ``base_dir``
    and counted per month and ``keys``. ``work_dir`` keeps the stream's
    checkpoint and the count store between runs, so each call processes only
    the files that arrived since the previous one.
    """
    spark = events.sparkSession
    calendar = open_tables(spark, base_dir).date_dim.select("calendar_date", MONTH)
    store = posixpath.join(work_dir, "store")
    query = start_monthly_counts(
        events,
        event_date,
        keys,
        calendar,
        store,
        posixpath.join(work_dir, "checkpoint"),
        value_name=value_name,
        whole_every=whole_every,
    )
    query.awaitTermination()
    return read_count_store(spark, store, keys, key_types, value_name)


def ed_counts_from_feed(
    spark: SparkSession,
    feed_dir: str,
    base_dir: TableSource,
    work_dir: str,
    max_files_per_trigger: int | None = 1000,
    whole_every: int = WHOLE_EVERY,
) -> DataFrame:
    """Main-ED attendances per month and department type, kept up to date from the current system's feed.

    Rows are dated by arrival date, so a row recorded late adds to its
    arrival month however old.
    """
    return update_monthly_counts(
        read_feed(spark, feed_dir, ED_ATTENDANCES, max_files_per_trigger),
        F.col("arrival_date"),
        ["department_type"],
        [T.StringType()],
        base_dir,
        work_dir,
        whole_every=whole_every,
    )


def satellite_counts_from_feeds(
    spark: SparkSession,
    utc_feed: str,
    miu_feed: str,
    base_dir: TableSource,
    work_dir: str,
    max_files_per_trigger: int | None = 1000,
    whole_every: int = WHOLE_EVERY,
) -> DataFrame:
    """Satellite-site attendances per month, department type and site, kept up to date from both current feeds.

    One stream reads the treatment centre's and the minor injury units' feed,
    and its checkpoint records the files read of each. Totals only ever grow, so
    the order in which rows arrive does not matter.
    """
    utc = read_feed(spark, utc_feed, UTC_ATTENDANCES, max_files_per_trigger)
    miu = read_feed(spark, miu_feed, MIU_ATTENDANCES, max_files_per_trigger)
    columns = ("arrival_date", "department_type")
    return update_monthly_counts(
        utc.select(*columns, F.lit(UTC_SITE).alias("site")).unionByName(
            miu.select(*columns, decode_codes("site_code", MIU_SITE_CODES).alias("site"))
        ),
        F.col("arrival_date"),
        ["department_type", "site"],
        [T.StringType(), T.StringType()],
        base_dir,
        work_dir,
        whole_every=whole_every,
    )


def late_month_alerts_from_feed(
    spark: SparkSession,
    feed_dir: str,
    base_dir: TableSource,
    work_dir: str,
    run_day: int = 15,
    percent: int = 2,
    max_files_per_trigger: int | None = 1000,
) -> DataFrame:
    """Main-ED months that gained many rows after a forecast had started from them.

    A month is used by the run on day ``run_day`` of the next one. Rows recorded
    from then on are late. A month and department type raises an alert once its
    late rows number more than ``percent`` percent of the others; ``alert_ts`` is
    when the row was recorded that did it. Late rows are counted by the time they were recorded
    and the others as one number, so the alerts do not depend on the order
    in which rows arrive.
    """
    used = F.date_add(F.add_months(F.trunc("arrival_date", "month"), 1), run_day - 1).cast("timestamp_ntz")
    rows = read_feed(spark, feed_dir, ED_ATTENDANCES, max_files_per_trigger).where("department_type IS NOT NULL")
    counts = update_monthly_counts(
        rows.withColumn("late_at", F.when(F.col("recorded_ts") >= used, F.col("recorded_ts"))),
        F.col("arrival_date"),
        ["department_type", "late_at"],
        [T.StringType(), T.TimestampNTZType()],
        base_dir,
        work_dir,
    ).where(F.col(MONTH).isNotNull())
    month = [MONTH, "department_type"]
    on_time = F.sum(F.when(F.col("late_at").isNull(), F.col("attendances")).otherwise(0)).over(Window.partitionBy(*month))
    late = F.when(F.col("late_at").isNotNull(), F.col("attendances")).otherwise(0)
    so_far = F.sum(late).over(Window.partitionBy(*month).orderBy("late_at"))
    return (
        counts.select(*month, "late_at", on_time.alias("on_time"), late.alias("_late"), so_far.alias("_so_far"))
        .groupBy(*month)
        .agg(
            F.max("on_time").alias("on_time"),
            F.sum("_late").alias("late"),
            F.min(F.when(F.col("_so_far") * 100 > F.col("on_time") * percent, F.col("late_at"))).alias("alert_ts"),
        )
        .where("alert_ts IS NOT NULL")
    )
