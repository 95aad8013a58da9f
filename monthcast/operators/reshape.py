"""Report shapes: roll-ups, the wide forecast and the year grid.

Both pivots use a fixed, known list of columns (the horizon months or the
twelve months of year), so they compile to one conditional aggregate with
no extra job to discover the pivot values. A duplicate cell is an error
rather than being silently aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.dates import add_months
from monthcast.operators.history import MONTH


def rollup(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str | None = None) -> DataFrame:
    """Sums ``value_col`` up to ``group_cols`` (NULLs ignored; NULL when all are NULL)."""
    return df.groupBy(*group_cols).agg(F.sum(value_col).cast("long").alias(out_col or value_col))


def _no_duplicate_cells(n_rows, n_cells, what: str):
    """A filter predicate that is always true, or fails the query on a duplicate cell.

    Used as a filter so the optimizer cannot prune the check away.
    """
    return F.when(n_rows != n_cells, F.raise_error(F.lit(f"duplicate cells in {what}"))).otherwise(F.lit(True))


def _distinct_count(number: Column, limit: int) -> Column:
    """Distinct values of a number from 0 to ``limit``, from bit masks: it combines like a sum, without a further shuffle."""
    one = F.lit(1).cast("long")
    masks = [
        F.bit_count(F.coalesce(F.bit_or(F.when(number.between(at, at + 59), F.call_function("shiftleft", one, number - at))), F.lit(0)))
        for at in range(0, limit + 1, 60)
    ]
    return reduce(Column.__add__, masks)


def pivot_year_grid(
    df: DataFrame,
    index: Sequence[str],
    value_col: str,
    month_col: str = MONTH,
) -> DataFrame:
    """One row per ``index`` and year with ``m01``..``m12`` holding each month's value.

    Months without a value stay NULL.
    """
    with_parts = df.withColumn("year", F.year(month_col)).withColumn("_moy", F.month(month_col))
    cells = [F.max(F.when(F.col("_moy") == m, F.col(value_col))).cast("long").alias(f"m{m:02d}") for m in range(1, 13)]
    grid = with_parts.groupBy(*index, "year").agg(
        *cells,
        F.count(F.lit(1)).alias("_rows"),
        _distinct_count(F.col("_moy"), 12).alias("_cells"),
    )
    return grid.filter(_no_duplicate_cells(F.col("_rows"), F.col("_cells"), "year grid")).select(
        *index, "year", *[f"m{m:02d}" for m in range(1, 13)]
    )


def horizon_labels(start: date, end: date) -> list[str]:
    """``yyyy-MM-dd`` labels of every month from ``start`` to ``end``."""
    labels, m = [], start
    while m <= end:
        labels.append(m.isoformat())
        m = add_months(m, 1)
    return labels


def pivot_forecast_wide(
    df: DataFrame,
    index: Sequence[str],
    start: date,
    end: date,
    value_col: str = "forecast",
) -> DataFrame:
    """One row per ``index`` and one ``BIGINT`` column per horizon month, named ``yyyy-MM-dd``."""
    labels = horizon_labels(start, end)
    cells = [
        F.max(F.when(F.col(MONTH) == F.lit(date.fromisoformat(lab)), F.col(value_col))).cast("long").alias(lab)
        for lab in labels
    ]
    place = F.months_between(MONTH, F.lit(start)).cast("int")
    inside = F.col(MONTH).between(F.lit(start), F.lit(end))
    wide = df.groupBy(*index).agg(
        *cells,
        F.count_if(inside).alias("_rows"),
        _distinct_count(F.when(inside, place), len(labels)).alias("_cells"),
    )
    return wide.filter(_no_duplicate_cells(F.col("_rows"), F.col("_cells"), "wide forecast")).select(
        *index, *[F.col(f"`{lab}`") for lab in labels]
    )


def grid_row_counts(grid: DataFrame, index: Sequence[str], run_year: int) -> DataFrame:
    """Per series: grid rows up to and including ``run_year`` and after it."""
    return grid.groupBy(*index).agg(
        F.count_if(F.col("year") <= F.lit(run_year)).alias("past_rows"),
        F.count_if(F.col("year") > F.lit(run_year)).alias("future_rows"),
    )


def year_ordinal(grid: DataFrame, index: Sequence[str]) -> DataFrame:
    """Numbers each series' distinct years 1, 2, ... in order, without gaps."""
    years = grid.select(*index, "year").distinct()
    w = Window.partitionBy(*index).orderBy("year")
    return years.withColumn("ordinal", F.dense_rank().over(w).cast("int"))


__all__ = [
    "grid_row_counts",
    "horizon_labels",
    "pivot_forecast_wide",
    "pivot_year_grid",
    "rollup",
    "year_ordinal",
]
