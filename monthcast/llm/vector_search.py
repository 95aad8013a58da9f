"""Exact search for the largest inner products, with queries and data indexed together.

A bounded sample gives centres that are far from each other. Every vector
belongs to the cell of its nearest centre, and a cell's radius covers all its
vectors. Large cells are cut into blocks, so that no task holds more than a
block. Queries first search their own cell, which tells them a score that they
reach. They then visit only the cells whose radius leaves room for more.

Within a block, a cover tree of its vectors meets one of the visiting queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.blocks import search_blocks
from monthcast.llm.cover_tree import CoverTree, best_products, norms, spread
from monthcast.llm.tables import stored
from monthcast.llm.vectors import Extent, extent, few_of_equal, highest, matrix, whole_vectors

#: Vectors in a block, sampled vectors that cells are chosen from, and queries that are indexed at a time.
BLOCK_ROWS, SAMPLE_ROWS, QUERY_ROWS = 32_768, 1_024, 2_048

_LOWEST = -(1 << 63)
_FOUND = "query long, rid long, score long"


def top_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 1,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query, exactly.

    Components are multiplied by ``scale`` and rounded down first, so scores
    are whole numbers; they must fit 64 bits. Returns ``query_id``, ``rank``
    from 1, the matching id and ``score``. Ties go to the smaller id. A query
    does not match rows of its own id; with fewer than ``k`` others it gets all.

    Rows with a null id, a null vector or a component that is null or not
    finite take no part. Shorter vectors count as filled up with zeros. Rows
    that are equal in id and vector count once; the vectors of an id with
    several are different matches, and as queries share one ranking. Other
    columns are ignored. Ids must be whole numbers.
    """
    data = whole_vectors(vectors, scale, id_column, vector_column)
    asked = whole_vectors(queries, scale, id_column, vector_column).distinct()
    of_data, of_queries = extent(data), extent(asked)
    size = Extent(of_data.rows, max(of_data.width, of_queries.width), max(of_data.largest, of_queries.largest))
    centres = _centres(data, size, block_rows)
    data = stored(_in_cells(data, centres, size), "cells")
    # One row per cell; their number is bounded by the sample.
    summary = data.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), F.max("distance").alias("radius")).collect()
    if not summary:
        return _ranked(data.sparkSession.createDataFrame([], _FOUND), k, id_column)
    radii, parts = np.full(len(centres), -1.0), np.zeros(len(centres), np.int64)
    for row in summary:
        radii[row["cell"]], parts[row["cell"]] = row["radius"], -(-row["rows"] // block_rows)
    ends = np.cumsum(parts)
    # The first and last of the blocks that hold a cell.
    first, last = (F.element_at(F.lit(x.tolist()), F.col("cell") + 1).cast("int") for x in (ends - parts, ends - 1))
    own_block = (first + F.pmod(F.xxhash64("rid"), last - first + 1)).cast("int").alias("block")
    data = data.select(own_block, "rid", "vec")

    def visit(queries: DataFrame) -> DataFrame:
        visitors = queries.select("rid", "vec", "least", F.explode("cells").alias("cell")).where(last >= first)
        every_block = F.explode(F.sequence(first, last)).alias("block")
        return _search(data, visitors.select(every_block, "rid", "vec", "least"), int(ends[-1]), size, k)

    asked = stored(_in_cells(asked, centres, size), "queries").select("rid", "vec", "cell")
    home = asked.select("rid", "vec", F.lit(_LOWEST).alias("least"), F.array("cell").alias("cells"))
    near = stored(visit(home), "near")
    reached = highest(near, k, ["query"], "score", "rid").groupBy("query").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
    informed = asked.join(reached.where(F.col("n") == k), asked["rid"] == reached["query"], "left").select(
        "rid", "vec", "cell", F.coalesce("least", F.lit(_LOWEST)).alias("least")
    )
    return _ranked(near.union(visit(_with_targets(informed, centres, radii, size))), k, id_column)


def _ranked(found: DataFrame, k: int, id_column: str) -> DataFrame:
    return highest(found, k, ["query"], "score", "rid").select(
        F.col("query").alias("query_id"), "rank", F.col("rid").alias(id_column), "score"
    )


def _centres(data: DataFrame, size: Extent, block_rows: int) -> np.ndarray:
    """Vectors of a sample that are far from each other, about one for each block."""
    rows = data.orderBy(F.xxhash64("rid"), "rid").limit(SAMPLE_ROWS).toArrow()
    if not len(rows):
        return np.zeros((0, size.width))
    sample = matrix(rows["vec"].combine_chunks(), size).astype(np.float64)
    return sample[spread(sample, -(-size.rows // block_rows))[0]]


def _in_cells(vectors: DataFrame, centres: np.ndarray, size: Extent) -> DataFrame:
    """Adds each vector's nearest centre (``cell``) and its distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vec"], size).astype(np.float64)
            cell = (np.square(norms(centres)) - 2 * (x @ centres.T)).argmin(axis=1)
            distance = norms(x - centres[cell])
            yield pa.record_batch({"rid": batch["rid"], "vec": batch["vec"], "cell": cell.astype(np.int32), "distance": distance})

    return vectors.select("rid", "vec").mapInArrow(run, "rid long, vec array<long>, cell int, distance double")


def _with_targets(queries: DataFrame, centres: np.ndarray, radii: np.ndarray, size: Extent) -> DataFrame:
    """The other cells in which a query can still find a score as good as ``least``."""
    lengths = norms(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vec"], size).astype(np.float64)
            own = norms(x)[:, None]
            bound = x @ centres.T + own * radii + 1e-9 * own * (lengths + radii) + 1e-6
            open_ = (bound >= batch["least"].to_numpy()[:, None]) & (radii >= 0)
            open_[np.arange(len(x)), batch["cell"].to_numpy()] = False
            offsets = np.concatenate([[0], np.cumsum(open_.sum(axis=1))]).astype(np.int32)
            cells = pa.ListArray.from_arrays(offsets, np.nonzero(open_)[1].astype(np.int32))
            yield pa.record_batch({"rid": batch["rid"], "vec": batch["vec"], "least": batch["least"], "cells": cells})

    return queries.mapInArrow(run, "rid long, vec array<long>, least long, cells array<int>")


def _search(data: DataFrame, visitors: DataFrame, blocks: int, size: Extent, k: int) -> DataFrame:
    """Searches the blocks that queries visit; up to ``k`` matches per query and block."""

    def load(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, CoverTree]:
        ids, x = rows["rid"].to_numpy(), matrix(rows["vec"].combine_chunks(), size)
        few = few_of_equal(ids, x, k + 1)
        return ids[few], x[few], CoverTree(x[few])

    def search(block: tuple[np.ndarray, np.ndarray, CoverTree], batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, x, tree = block
        for at in range(0, len(batch), QUERY_ROWS):
            asked = batch.slice(at, QUERY_ROWS)
            own, least = asked["rid"].to_numpy(), asked["least"].to_numpy()
            query, row, score = best_products(matrix(asked["vec"], size), own, least, x, ids, tree, k)
            yield pa.record_batch({"query": own[query], "rid": ids[row], "score": score.astype(np.int64)})

    return search_blocks(data, visitors, blocks, load, search, _FOUND)
