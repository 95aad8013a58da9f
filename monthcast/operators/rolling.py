"""The seasonal forecast of every series from every past run month, in one plan.

A forecast from run month ``o`` only uses history before ``o``, so all it needs
are running figures: the mean of each month of year so far, the months of year
seen so far, and each segment's yearly totals so far. They are computed once
along the months of each series; no history row is copied to the run months
after it. For leads of up to twelve months the rows of a target's month of year
before the run month are those before the target, so one running mean serves
all run months.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.dates import add_months
from monthcast.functions.numeric import truncate_count
from monthcast.operators.history import MONTH


def _every_month(rows: DataFrame, keys: Sequence[str], values: Sequence[str], last: date) -> DataFrame:
    """A row for every calendar month of each key from its first month to ``last``; values are NULL where it has none."""
    months = (
        rows.groupBy(*keys)
        .agg(F.min(MONTH).alias("_first"))
        .where(F.col("_first") <= F.lit(last))
        .select(*keys, F.explode(F.sequence("_first", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias(MONTH))
    )
    return months.join(rows.select(*keys, MONTH, *values), [*keys, MONTH], "left")


def _running_growth(history: DataFrame, segment_keys: Sequence[str], value_col: str, last: date) -> DataFrame:
    """Each segment's mean yearly growth as known before each ``origin``."""
    keys = list(segment_keys)
    totals = history.groupBy(*keys, MONTH).agg(F.sum(value_col).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    months = _every_month(totals, keys, ["_sum", "_rows"], last).withColumn("_year", F.year(MONTH))
    so_far = Window.partitionBy(*keys, "_year").orderBy(MONTH)
    annual = F.try_divide(F.sum("_sum").over(so_far).cast("double"), F.sum("_rows").over(so_far)) * 12
    months = months.select(*keys, "_year", MONTH, annual.alias("_annual"))

    earlier = Window.partitionBy(*keys).orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    years = (
        months.groupBy(*keys, "_year")
        .agg(F.max_by("_annual", MONTH).alias("_whole"))
        .withColumn("_before", F.last("_whole", ignorenulls=True).over(earlier))
        .withColumn("_ratio", F.try_divide("_whole", "_before"))
        .select(
            *keys,
            "_year",
            "_before",
            F.coalesce(F.sum("_ratio").over(earlier), F.lit(0.0)).alias("_ratios"),
            F.count("_ratio").over(earlier).alias("_n"),
        )
    )
    this_year = F.try_divide("_annual", "_before")
    return months.join(years, [*keys, "_year"]).select(
        *keys,
        F.add_months(MONTH, 1).alias("origin"),
        F.try_divide(
            F.col("_ratios") + F.coalesce(this_year, F.lit(0.0)), F.col("_n") + this_year.isNotNull().cast("int")
        ).alias("growth"),
    )


def rolling_forecasts(
    history: DataFrame,
    keys: Sequence[str],
    growth_keys: Sequence[str],
    last_origin: date,
    lead_months: int = 12,
    value_col: str = "attendances",
) -> DataFrame:
    """Forecasts each series from every month after its first up to ``last_origin``.

    ``history`` is a clean history as for ``forecast_demand``, and so is the
    method; each forecast is anchored on the month before its ``origin``.
    Returns ``origin, keys..., month_start, lead, forecast`` for ``lead_months``
    (1 to 12) months from each origin.
    """
    if not 1 <= lead_months <= 12:
        raise ValueError("lead_months must be between 1 and 12")
    keys = list(keys)
    segment = [k for k in growth_keys if k not in keys]
    last_anchor = add_months(last_origin, -1)
    grid = _every_month(
        history.where(F.col(MONTH) <= F.lit(last_anchor)), [*keys, *segment], [value_col], add_months(last_origin, lead_months - 1)
    )
    same_month = Window.partitionBy(*keys, F.month(MONTH)).orderBy(MONTH)
    along = Window.partitionBy(*keys).orderBy(MONTH)
    until_now = (Window.unboundedPreceding, Window.currentRow)
    states = (
        grid.withColumn("_mean", F.avg(value_col).over(same_month.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_anchor_mean", F.avg(value_col).over(same_month.rowsBetween(*until_now)))
        .withColumn(
            "_seen", F.count_if(F.col(value_col).isNotNull() & F.col("_mean").isNull()).over(along.rowsBetween(*until_now))
        )
        .withColumn("_next", F.collect_list(F.struct(MONTH, "_mean")).over(along.rowsBetween(1, lead_months)))
        .where(F.col(MONTH) <= F.lit(last_anchor))
    )
    base = F.when(
        F.col(value_col).isNotNull() & (F.col("_seen") == 12), F.col(value_col) * F.col("_target._mean") / F.col("_anchor_mean")
    ).otherwise(F.col("_target._mean"))
    targets = (
        states.withColumn("origin", F.add_months(MONTH, 1))
        .withColumn("_target", F.explode("_next"))
        .where("_target._mean IS NOT NULL")
        .select("origin", *keys, *segment, F.col("_target").getField(MONTH).alias(MONTH), base.alias("_base"))
    )
    growth = _running_growth(history, growth_keys, value_col, last_anchor)
    uplift = F.pow("growth", F.year(MONTH) - F.year("origin") + 1)
    return targets.join(growth, [*growth_keys, "origin"], "left").select(
        "origin",
        *keys,
        MONTH,
        (F.months_between(MONTH, "origin").cast("int") + 1).alias("lead"),
        truncate_count(F.col("_base") * uplift).alias("forecast"),
    )
