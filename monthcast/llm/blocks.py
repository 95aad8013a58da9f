"""Data in blocks that tasks can hold, each searched by rows that pass by."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Block = TypeVar("Block")


def search_blocks(
    data: DataFrame,
    visitors: DataFrame,
    blocks: int,
    load: Callable[[pa.Table], Block],
    search: Callable[[Block, pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Brings each block of ``data`` and its visitors to one task, which holds the block and lets the visitors pass by.

    The integer column ``block``, below ``blocks``, says which block a row
    belongs to or visits. Visitors come in batches; blocks without visitors are not loaded.
    """
    together = data.withColumn("visits", F.lit(0)).unionByName(visitors.withColumn("visits", F.lit(1)), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, loaded = [], None
        for batch in batches:
            own = int(np.searchsorted(batch["visits"].to_numpy(), 1))
            if own:
                rows.append(batch.slice(0, own))
            if own == len(batch):
                continue
            if rows:
                loaded, rows = load(pa.Table.from_batches(rows).combine_chunks()), []
            if loaded is not None:
                yield from search(loaded, batch.slice(own))

    return together.repartitionById(blocks, "block").sortWithinPartitions("visits").mapInArrow(run, schema)
