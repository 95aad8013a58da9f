"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are matched by multi-index hashing. Each one is cut into two
segments, and each segment has a table of its own that files fingerprints under
that segment's value. Two fingerprints that differ in up to two bits differ in
at most one bit in one of the segments. So each fingerprint looks up its own
value and all values one bit away in both tables, and the complete distance to
every match is verified.

A value that very many fingerprints share, as those of many near copies do,
would match them all with each other. Whatever meets at such a value is filed
by whole fingerprints instead: under itself and everything one bit away. Two
that differ in up to two bits share such an entry, which has room for 65
fingerprints at most, and these are linked to one of them and not pairwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.components import connected_components
from monthcast.llm.tables import restored_id, stored, texts_by_id
from monthcast.llm.words import pieces

BITS = 64
#: First bits of the segments, all of equal length.
SEGMENTS, SEGMENT_BITS = (0, 32), 32
SEED = 42

#: Fingerprints that may share a segment's value before they count as a crowd.
CROWD = 32


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is set in over half of their XXH64 values."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    width = min(shingle, len(parts))
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    stops = np.cumsum(sizes + 1) - 1
    starts = (stops - sizes)[: len(parts) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts, stops[width - 1 :].tolist(), strict=True)], np.uint64
    )
    counts = np.zeros(BITS, np.int64)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    for at in range(0, len(octets), 1 << 14):
        counts += np.unpackbits(octets[at : at + (1 << 14)], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "body"):
            found = [fingerprint(body, shingle) for body in piece["body"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch({"rid": piece["rid"], "fp": np.array(found, np.uint64).view(np.int64)})

    return run


def close_pairs(prints: DataFrame, max_distance: int = 2, crowd: int = CROWD) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints up to ``max_distance`` bits apart.

    ``prints`` has distinct long values in column ``fp``. Every link joins two
    fingerprints within the distance; two that are within it are linked
    directly or through others that are. ``crowd`` decides how they are found,
    not which.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    mask = (1 << SEGMENT_BITS) - 1
    # A few bytes become many rows each; a fixed number of partitions keeps them from being merged by their size.
    # They are dealt by a hash of the value: dealt by the value itself, the planner would reuse the caller's partitions.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = prints.select("fp").repartition(tasks, F.xxhash64("fp"))
    segments = F.array(*(F.struct(F.lit(at).alias("segment"), F.shiftrightunsigned("fp", at).bitwiseAND(mask).alias("value")) for at in SEGMENTS))
    filed = stored(spread.select("fp", F.explode(segments).alias("s")).select("s.segment", "s.value", "fp"), "segment-tables")
    sizes = stored(filed.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("n")), "segment-sizes")

    # Of two values one bit apart, the one without the bit looks up the other.
    above = F.expr(f"transform(filter(sequence(0, {SEGMENT_BITS - 1}), i -> getbit(value, i) = 0), i -> value | shiftleft(1L, i))")
    looked_up = F.concat(F.array("value"), above if max_distance >= len(SEGMENTS) else F.array().cast("array<long>"))
    probes = filed.repartition(tasks, F.xxhash64("fp", "segment")).select("segment", "fp", F.explode(looked_up).alias("value"))
    own = F.expr(f"shiftrightunsigned(fp, segment) & {mask}L = value")
    hits = stored(probes.join(sizes, ["segment", "value"]).where(~own | (F.col("n") > 1)), "segment-matches")

    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    few = (
        hits.where(F.col("n") <= crowd)
        .select("segment", "value", F.col("fp").alias("a"))
        .join(filed.withColumnRenamed("fp", "b"), ["segment", "value"])
        .where((F.col("a") != F.col("b")) & (distance <= max_distance))
        .select("a", "b")
    )
    crowded = hits.where(F.col("n") > crowd).select("fp").distinct()
    links = few.union(_links_in_crowds(crowded.repartition(tasks, F.xxhash64("fp")), max_distance))
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _links_in_crowds(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links between fingerprints that share an entry: a value that is at most one bit away from each."""
    near = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(BITS)))
    entries = prints.select("fp", F.explode(near).alias("change")).select(F.col("fp").bitwiseXOR(F.col("change")).alias("entry"), "change")
    filed = (
        entries.groupBy("entry")
        .agg(F.bit_or("change").alias("changes"), F.max(F.expr("change = 0")).alias("own"))
        .where("bit_count(changes) + own::int > 1")
    )
    members = F.expr(
        f"transform(filter(sequence(0, {BITS - 1}), i -> getbit(changes, i) = 1), i -> entry ^ shiftleft(1L, i))"
    )
    centre = F.when(F.col("own"), F.col("entry")).otherwise(F.array_min("members"))
    return (
        filed.withColumn("members", members)
        .select(centre.alias("a"), F.explode("members").alias("b"))
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
    )


def group_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns a row per given row: the id, its ``fingerprint`` (long) and
    ``component_id``, the smallest id in its group.

    Words are compared without the case of A-Z. A text with fewer words than a
    shingle is one shingle; null and blank texts have fingerprint zero and
    form a group with whatever is close to it. A null id counts as larger than
    any other. Other columns are ignored. Ids must be whole numbers.
    """
    prints = stored(
        texts_by_id(docs, id_column, text_column).mapInArrow(_fingerprints(shingle), "rid long, fp long"), "fingerprints"
    )
    firsts = prints.groupBy("fp").agg(F.min("rid").alias("first_rid"))
    roots = connected_components(close_pairs(firsts.select("fp"), max_distance))
    grouped = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_rid").alias("component"))
    labels = grouped.join(smallest, "root").select("fp", "component")
    return prints.join(labels, "fp").select(
        restored_id().alias(id_column),
        F.col("fp").alias("fingerprint"),
        restored_id("component").alias("component_id"),
    )
