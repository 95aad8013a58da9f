"""Mines hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Scores are bounded before they are computed. Every vector is cut into segments
whose mean and deviation are kept. The inner product of two segments lies
within the product of their means, plus or minus that of their deviations,
times their length. Vectors that cannot matter to any anchor drop out at the
coarsest segments; the rest is bounded again with finer ones, and what is left
is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.blocks import search_blocks
from monthcast.llm.tables import stored
from monthcast.llm.vectors import Extent, extent, few_of_equal, highest, matrix, whole_vectors

#: Vectors in a block, and anchors and vectors that are compared at a time.
BLOCK_ROWS, ANCHOR_ROWS, CHUNK_ROWS = 32_768, 256, 2_048

#: Components in a segment, from the coarsest level to the finest; the first level is one segment.
SEGMENTS = (1 << 30, 16, 4)


class Summary(NamedTuple):
    """Means and deviations of the segments at one level, both times the root of the segment's length."""

    means: np.ndarray
    deviations: np.ndarray


def summarise(x: np.ndarray) -> list[Summary]:
    """Segment summaries of each row, from coarse to fine."""
    out, width = [], x.shape[1]
    for length in SEGMENTS if width else ():
        starts = np.arange(0, width, length)
        sizes = np.diff(np.append(starts, width))
        sums = np.add.reduceat(x, starts, axis=1, dtype=np.float64)
        squares = np.add.reduceat(np.square(x, dtype=np.float64), starts, axis=1)
        out.append(Summary(sums / np.sqrt(sizes), np.sqrt(np.maximum(squares - sums**2 / sizes, 0))))
    return out


def can_matter(left: list[Summary], right: list[Summary], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The rows on the right whose product with some row on the left can lie between that row's ``low`` and ``high``."""
    rows = np.arange(len(right[0].means)) if right else np.zeros(0, np.int64)
    for a, b in zip(left, right, strict=True):
        middle, reach = a.means @ b.means[rows].T, a.deviations @ b.deviations[rows].T
        # Rounding must not hide a match.
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-6
        rows = rows[((middle + reach >= low[:, None]) & (middle - reach <= high[:, None])).any(axis=0)]
    return rows


class _Vectors(NamedTuple):
    """A block's vectors in order of their labels."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    summary: list[Summary]


def _loader(size: Extent, k: int):
    def load(rows: pa.Table) -> _Vectors:
        ids, labels = (rows[c].to_numpy() for c in ("rid", "label"))
        x = matrix(rows["vec"].combine_chunks(), size)
        few = few_of_equal(ids, np.column_stack([labels.astype(x.dtype), x]), k + 1)
        few = few[np.argsort(labels[few], kind="stable")]
        return _Vectors(ids[few], labels[few], x[few], summarise(x[few]))

    return load


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The anchors of each label, a limited number at a time."""
    labels = batch["label"].to_numpy()
    order = np.argsort(labels, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
        for at in range(0, len(rows), ANCHOR_ROWS):
            yield batch.take(pa.array(rows[at : at + ANCHOR_ROWS]))


def _best(block: _Vectors, anchors: pa.RecordBatch, stretches: list[tuple[int, int]], low, high, size: Extent, k: int):
    """The ``k`` highest products within each of an anchor's ranges, ties with the last one included.

    ``low`` and ``high`` have a row per anchor and a column per range. Yields
    numbers of anchors, ranges and vectors, and scores.
    """
    own, x = anchors["rid"].to_numpy(), matrix(anchors["vec"], size)
    summary = summarise(x)
    lowest = np.finfo(x.dtype).min if x.dtype.kind == "f" else np.iinfo(x.dtype).min
    best = np.full((*low.shape, k), lowest, x.dtype)
    reached = low.copy()
    for first, last in stretches:
        for at in range(first, last, CHUNK_ROWS):
            part = slice(at, min(at + CHUNK_ROWS, last))
            near = [Summary(s.means[part], s.deviations[part]) for s in block.summary]
            rows = at + can_matter(summary, near, reached.min(axis=1), high.max(axis=1))
            scores = x @ block.x[rows].T
            other = own[:, None] != block.ids[rows]
            for j in range(low.shape[1]):
                fits = other & (scores >= low[:, j, None]) & (scores <= high[:, j, None])
                held = np.concatenate([best[:, j], np.where(fits, scores, lowest)], axis=1)
                best[:, j] = np.partition(held, -k, axis=1)[:, -k:]
                reached[:, j] = np.maximum(low[:, j], best[:, j, 0])
                anchor, row = np.nonzero(fits & (scores >= reached[:, j, None]))
                yield anchor, np.full(len(anchor), j), rows[row], scores[anchor, row]


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    scale: int = 1,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its closest positives, the closest negatives that are not too close.

    Closeness is the inner product of the vectors times ``scale``, rounded
    down, so scores are whole numbers; they must fit 64 bits with the percentage
    applied. An anchor's positives are the ``positives`` others of its
    label with the highest scores. Its negatives have another label and a score between
    ``least_percent`` and ``most_percent`` percent of the positive's; a
    negative positive score leaves none. Ties go to the smaller id. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; an anchor without positives or negatives has no rows.

    Rows with a null id, label or vector, or a component that is null or not
    finite, take no part. Shorter vectors count as filled up with zeros. Rows
    that are equal in id, label and vector count once; otherwise ids must be unique.
    Other columns are ignored. Ids and labels must be whole numbers.
    """

    def prepared(df: DataFrame) -> DataFrame:
        label = df[label_column].cast("long").alias("label")
        return whole_vectors(df.where(df[label_column].isNotNull()), scale, id_column, vector_column, label)

    data, asked = prepared(vectors), stored(prepared(anchors).distinct(), "anchors")
    of_data, of_anchors = extent(data), extent(asked)
    size = Extent(of_data.rows, max(of_data.width, of_anchors.width), max(of_data.largest, of_anchors.largest))
    # Blocks hold rows of all labels, so a common label is spread over all of them.
    blocks = max(1, -(-size.rows // block_rows))
    data = data.withColumn("block", F.pmod(F.xxhash64("rid"), F.lit(blocks)).cast("int"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")

    def closest(block: _Vectors, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for group in _groups(batch):
            own, label = group["rid"].to_numpy(), group["label"][0].as_py()
            same = tuple(np.searchsorted(block.labels, [label, label + 1]).tolist())
            low, high = np.full((len(own), 1), -np.inf), np.full((len(own), 1), np.inf)
            for anchor, _, row, score in _best(block, group, [same], low, high, size, positives):
                yield pa.record_batch({"anchor": own[anchor], "rid": block.ids[row], "score": score.astype(np.int64)})

    found = search_blocks(
        data, asked.select("*", everywhere), blocks, _loader(size, positives), closest, "anchor long, rid long, score long"
    )
    pairs = highest(found, positives, ["anchor"], "score", "rid").groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct("rank", "rid", "score"))).alias("positives")
    )
    informed = stored(asked.join(pairs, asked["rid"] == pairs["anchor"]).select("rid", "vec", "label", "positives"), "positives")

    def nearly(block: _Vectors, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for group in _groups(batch):
            own, label, known = group["rid"].to_numpy(), group["label"][0].as_py(), group["positives"]
            held = np.arange(positives) < known.value_lengths().to_numpy()[:, None]
            ids, scores = np.zeros(held.shape, np.int64), np.zeros(held.shape, np.int64)
            ids[held], scores[held] = (known.flatten().field(c).to_numpy() for c in (1, 2))
            # The least whole score that is enough, and the largest that is not too much; without a positive none fits.
            low = np.where(held, -((-least_percent * scores) // 100), 1).astype(size.kind)
            high = np.where(held, (most_percent * scores) // 100, 0).astype(size.kind)
            start, end = np.searchsorted(block.labels, [label, label + 1]).tolist()
            others = [(0, start), (end, len(block.ids))]
            for anchor, j, row, score in _best(block, group, others, low, high, size, negatives):
                yield pa.record_batch(
                    {
                        "anchor": own[anchor],
                        "positive": ids[anchor, j],
                        "positive_score": scores[anchor, j],
                        "rid": block.ids[row],
                        "score": score.astype(np.int64),
                    }
                )

    mined = search_blocks(
        data,
        informed.select("*", everywhere),
        blocks,
        _loader(size, negatives),
        nearly,
        "anchor long, positive long, positive_score long, rid long, score long",
    )
    return highest(mined, negatives, ["anchor", "positive"], "score", "rid").select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("rid").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
