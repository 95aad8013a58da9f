"""Annual growth per segment and its compounding over the horizon years.

A segment is the set of series that share one growth rate: the series
itself, or a coarser grouping whose totals are pooled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.operators.history import MONTH


def annualised_totals(history: DataFrame, growth_keys: Sequence[str], value_col: str = "attendances") -> DataFrame:
    """Each segment's yearly total scaled to twelve months.

    ``annualised = total / rows * 12`` where ``rows`` counts the history rows
    (series-months) present that year. Part years get no seasonal
    correction, and when segments pool several series a new small series
    lowers the mean per row.
    """
    return (
        history.groupBy(*growth_keys, F.year(MONTH).alias("year"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(value_col).cast("long").alias("total"))
        .withColumn("annualised", F.col("total") / F.col("rows") * F.lit(12))
    )


def yoy_growth(annual: DataFrame, growth_keys: Sequence[str], keep_first: bool = False) -> DataFrame:
    """Each year's annualised total over that of the previous year present.

    A gap (an excluded year) counts as one step. The first year of a segment
    has no ratio; it is dropped unless ``keep_first`` is set.
    """
    w = Window.partitionBy(*growth_keys).orderBy("year")
    out = annual.withColumn("previous_year", F.lag("year").over(w)).withColumn(
        "ratio", F.try_divide(F.col("annualised"), F.lag("annualised").over(w))
    )
    return out if keep_first else out.filter(F.col("previous_year").isNotNull())


def mean_growth(history: DataFrame, growth_keys: Sequence[str], value_col: str = "attendances") -> DataFrame:
    """One growth factor per segment: the mean of its year-on-year ratios.

    ``years`` counts its calendar years; ``growth`` is NULL with one year.
    """
    yoy = yoy_growth(annualised_totals(history, growth_keys, value_col), growth_keys, keep_first=True)
    return yoy.groupBy(*growth_keys).agg(
        F.count(F.lit(1)).cast("int").alias("years"), F.avg("ratio").alias("growth")
    )


def compound_uplift(
    growth: DataFrame,
    first_year: int | Column,
    last_year: int | Column,
    base_year: int | Column,
) -> DataFrame:
    """Adds one row per horizon year with ``uplift = growth ^ (year - base_year)``.

    The years are generated per segment (no join); both values stay NULL
    when growth is undefined. The bounds may be columns of ``growth``.
    """

    def _c(v):
        return v if isinstance(v, Column) else F.lit(int(v))

    return growth.withColumn("year", F.explode(F.sequence(_c(first_year), _c(last_year)))).withColumn(
        "uplift", F.pow(F.col("growth"), F.col("year") - _c(base_year))
    )
