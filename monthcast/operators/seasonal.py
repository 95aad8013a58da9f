"""Seasonal shape of each series: mean per month of year and month-to-month ratio."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.operators.history import MOY


def seasonal_profile(history: DataFrame, keys: Sequence[str], value_col: str = "attendances") -> DataFrame:
    """One row per series and month of year present: ``seasonal_mean`` and ``ratio``.

    The mean averages only the rows present (a missing month is not a zero).
    ``ratio`` divides each mean by that of the nearest earlier present month
    of year; the first wraps round to the last, so a series with one month
    of year gets 1 and the ratios of a series multiply to 1.
    """
    prof = history.groupBy(*keys, MOY).agg(F.avg(value_col).alias("seasonal_mean"))
    ordered = Window.partitionBy(*keys).orderBy(MOY)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    previous = F.coalesce(F.lag("seasonal_mean").over(ordered), F.last("seasonal_mean").over(whole))
    return prof.withColumn("ratio", F.try_divide(F.col("seasonal_mean"), previous))


def series_coverage(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct months of year per series and whether all twelve are present."""
    return (
        history.groupBy(*keys)
        .agg(F.count_distinct(MOY).cast("int").alias("months_of_year"))
        .withColumn("full", F.col("months_of_year") == 12)
    )


def series_catalogue(history: DataFrame, keys: Sequence[str], value_col: str = "attendances") -> DataFrame:
    """First and last month, number of months and total of each series."""
    return history.groupBy(*keys).agg(
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
        F.sum(value_col).cast("long").alias("total"),
    )
