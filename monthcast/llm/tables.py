"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthcast.sources.storage import scratch_dir

LAST_ID = (1 << 63) - 1

#: monotonically_increasing_id() holds the partition above this bit and the row's number in it below.
_PARTITION_BIT = 33


#: The tables written so far within each open block of :func:`temporary_tables`.
_temporary: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Deletes the tables that :func:`stored` writes within the block when it ends.

    Yields the list of their paths; what is taken from it stays.
    """
    made: list[str] = []
    _temporary.append(made)
    try:
        yield made
    finally:
        _temporary[:] = [other for other in _temporary if other is not made]
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once to a new folder that all executors share, and reads it from there.

    Used where several steps need the same rows: they are computed once, and
    a lost executor only costs a read.
    """
    path = scratch_dir(df.sparkSession, purpose)
    for made in _temporary:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_by_id(docs: DataFrame, id_column: str, text_column: str, carry: Sequence[str] = ()) -> DataFrame:
    """The id (``rid``) and text (``body``) of each row; a null id counts as the largest id, a null text as empty.

    Columns named in ``carry`` come along in a struct named ``carried``, where
    their names cannot clash with others.
    """
    return docs.select(
        F.coalesce(docs[id_column].cast("long"), F.lit(LAST_ID)).alias("rid"),
        F.coalesce(docs[text_column], F.lit("")).alias("body"),
        *([F.struct(*(docs[c] for c in carry)).alias("carried")] if carry else []),
    )


def restored_id(column: str = "rid"):
    """The id as it was given, null included."""
    return F.when(F.col(column) != LAST_ID, F.col(column))


def numbered(df: DataFrame, *order: Column | str, column: str) -> DataFrame:
    """Adds each row's number in the given order, from 1, without gathering rows in one task.

    Rows are sorted into range partitions; the partitions' row counts, one
    small row each, give the number that each partition starts from. The order
    should leave no ties, or their rows get their numbers in any order.
    """
    placed = stored(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(column, F.monotonically_increasing_id()),
        "ordered",
    )
    part = F.shiftright(column, _PARTITION_BIT)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(part.alias("part"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    within = F.col(column).bitwiseAND((1 << _PARTITION_BIT) - 1)
    return (
        placed.withColumn("part", part)
        .join(F.broadcast(starts), "part")
        .withColumn(column, F.col("start") + within + 1)
        .select(*placed.columns)
    )
