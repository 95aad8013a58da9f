"""Numeric helpers that never produce NaN or raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_count(c: Column, places: int = 6) -> Column:
    """Truncates a forecast to a whole number.

    The value is rounded to ``places`` decimals first so that floating-point
    noise such as ``100 * 1.15 = 114.99999999999999`` does not lose a unit.
    """
    return F.round(c, places).cast("long")
