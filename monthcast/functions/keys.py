"""Series keys: labels, packing several key columns into one value and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_label(*cols: str | Column, sep: str = " ") -> Column:
    """Joins key values with a separator in key order, e.g. ``'01 Main ED'``."""
    return F.concat_ws(sep, *[F.col(c) if isinstance(c, str) else c for c in cols])


def pack_keys(keys: Sequence[str]) -> Column:
    """Packs key columns into one struct so mixed key widths fit one column."""
    return F.struct(*[F.col(k) for k in keys])


def unpack_keys(packed: str, keys: Sequence[str]) -> list[Column]:
    """Splits a struct made by :func:`pack_keys` back into its columns."""
    return [F.col(packed).getField(k).alias(k) for k in keys]


def fold_name(c: str | Column) -> Column:
    """Case- and trailing-space-insensitive form of a name (NULL stays NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(col))
