"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.tables import stored, temporary_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels each node with the smallest node it is linked to, over any number of steps.

    ``edges`` has two long columns, ``a`` and ``b``. Returns ``node`` and
    ``root``, a row for each node of an edge between two different nodes.

    Every pass re-hangs each node's neighbours on the smallest of them, first
    those above the node and then those below, until only stars are left; the
    passes grow with the logarithm of the longest chain. Minima are combined
    before the shuffle and neighbours come by join, so a node with very many
    links does not gather in one task.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    state, before = None, []
    while True:
        with temporary_tables(edges.sparkSession) as made:
            # The links of the last pass go once those of this one are stored.
            made += before
            links = stored(_hang_lower(_hang_higher(stored(links, "links") if state is None else links)), "links")
            before = [made.pop()]
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                links.select("low", "low").distinct()
            )
        state = now


def _hang_higher(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _hang_lower(links: DataFrame) -> DataFrame:
    """Links every node, and its smaller neighbours, to the smallest neighbour."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.select("high", F.col("least").alias("low")).union(moved).distinct()
