"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.tables import stored

#: monotonically_increasing_id() holds the partition above this bit and the row's number in it below.
_PARTITION_BIT = 33


def assign_shards(
    docs: DataFrame, shards: int = 24, overhead: int = 8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cuts the documents, in order of id, into ``shards`` stretches of nearly equal bytes.

    A document's ``size`` is its text's UTF-8 bytes plus ``overhead``. The
    documents are sorted into range partitions, the partitions' totals give
    each partition's starting offset, and running sums within partitions give
    every document's place in the whole. A document belongs to the shard in
    whose share of the bytes its middle falls, so no shard is further from an
    equal share than its largest documents at the two cuts.

    Returns a row per given row: the id, ``size``, ``text_crc32``, ``shard``
    and ``slot``, the row's number within its shard, without gaps from 0.

    Null texts count as empty. Null ids come first. Rows that are equal in id
    and text get places in any order. Other columns are ignored. No rows give
    no rows; with fewer documents than shards some shards stay empty.
    """
    body = F.coalesce(docs[text_column], F.lit(""))
    sized = docs.select(
        docs[id_column].alias("id"),
        (F.octet_length(body).cast("long") + overhead).alias("size"),
        F.crc32(body.cast("binary")).alias("crc"),
    )
    order = ["id", "crc", "size", "tie"]
    placed = stored(
        sized.withColumn("tie", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("id", "size", "crc", F.monotonically_increasing_id().alias("place")),
        "sizes",
    ).withColumn("part", F.shiftright("place", _PARTITION_BIT))

    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    # One row per partition: small, however large the collection.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(within)) - F.col("size")
    row = F.col("rows_before") + F.col("place").bitwiseAND((1 << _PARTITION_BIT) - 1)
    cut = placed.join(offsets, "part").select(
        "id", "size", "crc", row.alias("row"), F.floor(middle * shards / (2 * F.col("all_bytes"))).alias("shard")
    )
    starts = cut.groupBy("shard").agg(F.min("row").alias("first_row"))
    return cut.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_column),
        "size",
        F.col("crc").alias("text_crc32"),
        F.col("shard").cast("int").alias("shard"),
        (F.col("row") - F.col("first_row")).alias("slot"),
    )
