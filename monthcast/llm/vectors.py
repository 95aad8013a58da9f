"""Vectors of whole numbers, as Spark rows and as numpy matrices."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Whole numbers up to this size are exact in double precision, also when multiplied by a percentage.
_EXACT = float(1 << 45)


class Extent(NamedTuple):
    """Number of vectors, components of the longest one, and the largest component without its sign."""

    rows: int
    width: int
    largest: int

    @property
    def kind(self) -> np.dtype:
        """The type in which all inner products are exact; doubles where they suffice, since they multiply faster."""
        return np.dtype(np.float64 if max(self.width, 1) * float(self.largest) ** 2 < _EXACT else np.int64)


def whole_vectors(df: DataFrame, scale: int, id_column: str, vector_column: str, *others: Column) -> DataFrame:
    """Each row's id (``rid``) and the whole parts, rounded down, of ``scale`` times its vector (``vec``).

    Rows without an id or a vector, or with a component that is null or not
    finite, are left out.
    """
    x = df[vector_column]
    finite = F.forall(x, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return df.where(df[id_column].isNotNull() & x.isNotNull() & finite).select(
        df[id_column].cast("long").alias("rid"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("vec"),
        *others,
    )


def extent(vectors: DataFrame) -> Extent:
    largest = F.array_max(F.transform("vec", lambda c: F.abs(c)))
    found = vectors.agg(F.count(F.lit(1)), F.max(F.size("vec")), F.max(largest)).first()
    return Extent(*(int(x or 0) for x in found))


def matrix(vectors: pa.Array, size: Extent) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), size.width), size.kind)
    out[np.arange(size.width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def highest(df: DataFrame, k: int, by: list[str], score: str, tie: str, column: str = "rank") -> DataFrame:
    """The ``k`` highest scores of each group with their rank from 1; ties go to the smaller ``tie``.

    Each task first drops what is not among its own ``k`` highest of a group.
    """
    order = Window.partitionBy(*by).orderBy(F.desc(score), tie)
    return df.withColumn(column, F.row_number().over(order)).where(F.col(column) <= k)


def few_of_equal(ids: np.ndarray, x: np.ndarray, most: int) -> np.ndarray:
    """Of rows that are equal in ``x``, those with the ``most`` smallest ids, each id once.

    Equal vectors have equal scores, so a search for fewer than ``most`` needs no others.
    """
    order = np.lexsort((ids, *x.T))
    same = np.zeros(len(order), bool)
    same[1:] = (x[order[1:]] == x[order[:-1]]).all(axis=1)
    new = ~same
    new[1:] |= ids[order[1:]] != ids[order[:-1]]
    order, same = order[new], same[new]
    starts = np.flatnonzero(~same)
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < most]
