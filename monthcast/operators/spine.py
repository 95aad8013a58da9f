"""The month-by-month path: a spine of future months per series and the chained base.

The closed form in :mod:`monthcast.operators.forecast` is what the forecast
uses; these operators expose the same projection one month at a time, for
inspection and as an independent check that the chain telescopes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.dates import month_sequence
from monthcast.operators.forecast import Horizon, series_anchor
from monthcast.operators.history import MONTH, MOY
from monthcast.operators.seasonal import seasonal_profile


def forecast_spine(series_anchors: DataFrame, keys: Sequence[str], horizon: Horizon) -> DataFrame:
    """Every month after each series' anchor month up to the horizon end, labelled by phase.

    ``series_anchors`` holds ``keys..., anchor_month``. Months before the
    horizon start are ``'interim'`` (computed, never reported), the rest
    ``'forecast'``. Months are generated per series, with no join.
    """
    months = month_sequence(F.add_months(F.col("anchor_month"), 1), F.lit(horizon.end))
    return (
        series_anchors.select(*keys, F.explode(months).alias(MONTH))
        .withColumn(MOY, F.month(MONTH))
        .withColumn(
            "phase",
            F.when(F.col(MONTH) < F.lit(horizon.start), F.lit("interim")).otherwise(F.lit("forecast")),
        )
    )


def chained_base(
    history: DataFrame,
    keys: Sequence[str],
    anchor_month: date | Column,
    horizon: Horizon,
    value_col: str = "attendances",
) -> DataFrame:
    """Projects each chainable series month by month from its anchor to the horizon end.

    A series is chainable when it has an anchor row and all twelve months of
    year. ``base`` is the anchor value at the anchor month; each later month
    multiplies the previous base by that month's seasonal ratio, as a running
    product over a window partitioned by series.
    """
    profile = seasonal_profile(history, keys, value_col)
    ratios = (
        profile.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_moys"),
            F.map_from_entries(F.collect_list(F.struct(MOY, "ratio"))).alias("_ratio"),
        )
        .filter(F.col("_moys") == 12)
    )
    anchors = series_anchor(history, keys, anchor_month, value_col)
    months = month_sequence(F.col("anchor_month"), F.lit(horizon.end))
    steps = anchors.join(ratios, list(keys), "inner").select(
        *keys,
        "anchor_value",
        "anchor_month",
        F.explode(months).alias(MONTH),
        "_ratio",
    )
    step_ratio = F.when(F.col(MONTH) == F.col("anchor_month"), F.lit(1.0)).otherwise(
        F.element_at("_ratio", F.month(MONTH))
    )
    running = Window.partitionBy(*keys).orderBy(MONTH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(
        *keys,
        MONTH,
        (F.col("anchor_value") * F.product(step_ratio).over(running)).alias("base"),
    )
