"""Seasonal demand forecast with compounding annual growth.

For series ``s`` with clean monthly history ``y`` and anchor month ``a``:

* ``mean(s, m)`` averages ``y`` over the rows present with month of year ``m``.
* With an anchor row and all twelve months of year, the month-by-month chain
  ``base(t) = base(t-1) * mean(moy(t)) / mean(moy(t-1))`` telescopes to
  ``base(t) = y(s, a) * mean(moy(t)) / mean(moy(a))``; otherwise
  ``base(t) = mean(moy(t))`` and a month of year never seen gets no row.
* ``g`` is the mean of the year-on-year ratios of the annualised totals of
  the series' growth segment, and ``forecast = trunc(round(base * g ^ (year -
  base_year), 6))``, NULL when ``g`` is undefined.

The plan uses the closed form: at most twelve base rows per series are
computed next to the seasonal profile, and each is expanded to its horizon
months by a generator after the last shuffle, so no interim month and no
horizon join is ever materialised. The history arrives hash-partitioned on
the series keys (see ``consolidate_months``), so the profile aggregate, the
window over the series and the growth join need no further exchange when
growth is per series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.dates import add_months, first_of_month
from monthcast.functions.numeric import truncate_count
from monthcast.operators.growth import compound_uplift, mean_growth
from monthcast.operators.history import MONTH, MOY


@dataclass(frozen=True)
class Horizon:
    """The months reported as forecast, ``start`` to ``end`` inclusive (first days of months).

    The uplift exponent is 1 in the first horizon year and grows by one each
    January: ``base_year`` is the year before the first horizon year.
    """

    start: date
    end: date

    def __post_init__(self):
        if self.start.day != 1 or self.end.day != 1:
            raise ValueError("horizon bounds must be first days of months")
        if self.end < self.start:
            raise ValueError("horizon ends before it starts")

    @property
    def base_year(self) -> int:
        return self.start.year - 1

    @property
    def months(self) -> int:
        return (self.end.year * 12 + self.end.month) - (self.start.year * 12 + self.start.month) + 1

    def check_run_date(self, as_of: date) -> None:
        """Rejects a run whose (incomplete) month lies after the first horizon month."""
        if first_of_month(as_of) > self.start:
            raise ValueError(
                f"run date {as_of.isoformat()} is after the first horizon month {self.start.isoformat()}"
            )

    def bounds(self) -> tuple[Column, Column, Column]:
        """First month, last month and base year as column expressions."""
        return F.lit(self.start), F.lit(self.end), F.lit(self.base_year)


def default_anchor_month(as_of: date) -> date:
    """The last complete month before the run date."""
    return add_months(first_of_month(as_of), -1)


def anchor_month_column(
    default: date,
    overrides: Sequence[tuple[Mapping[str, str], date]] = (),
) -> Column:
    """Per-series anchor month: ``default`` unless the series matches an override.

    Each override is ``({column: value, ...}, month)``; the first match wins.
    An override replaces the default anchor rather than adding a second one.
    """
    expr = None
    for match, month in overrides:
        cond = F.lit(True)
        for col, value in match.items():
            cond = cond & F.col(col).eqNullSafe(F.lit(value))
        expr = F.when(cond, F.lit(month)) if expr is None else expr.when(cond, F.lit(month))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


class ForecastResult(NamedTuple):
    forecast: DataFrame
    """``keys..., month_start, forecast`` for every horizon month a series gets.

    Growth keys that are not series keys (a pooled segment) come right after
    the series keys, so the forecast can be rolled up to its segment.
    """
    uplifts: DataFrame
    """``growth_keys..., year, growth, uplift`` per segment and horizon year."""
    diagnostics: DataFrame
    """``keys..., has_anchor, months_of_year, method, growth, forecast_rows, null_forecasts``."""
    base: DataFrame
    """``keys..., month_start, method, base``: the horizon base before growth."""
    growth: DataFrame
    """``growth_keys..., years, growth``."""


def series_anchor(
    history: DataFrame,
    keys: Sequence[str],
    anchor_month: date | Column,
    value_col: str = "attendances",
) -> DataFrame:
    """Each series' value in its anchor month: ``keys..., anchor_month, anchor_value``.

    A series without a history row in that month gets no row; there is no
    look-back to earlier months.
    """
    anchor_col = F.lit(anchor_month) if isinstance(anchor_month, date) else anchor_month
    return history.filter(F.col(MONTH) == anchor_col).select(
        *keys, F.col(MONTH).alias("anchor_month"), F.col(value_col).cast("long").alias("anchor_value")
    )


def _base_rows(
    history: DataFrame,
    keys: Sequence[str],
    carried: Sequence[str],
    anchor_month: Column,
    value_col: str,
    chain: bool,
) -> DataFrame:
    """Seasonal mean and base per series and month of year present (at most 12 rows).

    ``carried`` are columns determined by the series keys (its segment),
    kept for the growth join.
    """
    per_moy = history.groupBy(*keys, *carried, MOY).agg(
        F.avg(value_col).alias("seasonal_mean"),
        F.max(F.when(F.col(MONTH) == anchor_month, F.col(value_col))).alias("_anchor_here"),
    )
    series = Window.partitionBy(*keys)
    anchored = (
        per_moy.withColumn("months_of_year", F.count(F.lit(1)).over(series).cast("int"))
        .withColumn("anchor_value", F.max("_anchor_here").over(series))
        .withColumn(
            "anchor_mean",
            F.max(F.when(F.col("_anchor_here").isNotNull(), F.col("seasonal_mean"))).over(series),
        )
        .drop("_anchor_here")
    )
    can_chain = F.col("anchor_value").isNotNull() & (F.col("months_of_year") == 12)
    if not chain:
        can_chain = F.lit(False)
    return anchored.withColumn("method", F.when(can_chain, F.lit("chain")).otherwise(F.lit("mean"))).withColumn(
        "base",
        F.when(
            can_chain,
            F.col("anchor_value") * F.col("seasonal_mean") / F.col("anchor_mean"),
        ).otherwise(F.col("seasonal_mean")),
    )


def horizon_months_of(moy: Column, start: Column, end: Column) -> Column:
    """Array of the months from ``start`` to ``end`` whose month of year is ``moy`` (in order)."""
    first = F.add_months(start, F.pmod(moy - F.month(start), F.lit(12)))
    return F.when(first <= end, F.sequence(first, end, F.expr("INTERVAL 12 MONTH")))


def forecast_demand(
    history: DataFrame,
    keys: Sequence[str],
    as_of: date,
    horizon: Horizon,
    growth_keys: Sequence[str] | None = None,
    anchor_month: date | Column | None = None,
    value_col: str = "attendances",
    chain: bool = True,
) -> ForecastResult:
    """Forecasts every series of ``history`` over ``horizon``.

    ``history`` holds ``keys..., month_start, moy, <value_col>`` with one row
    per series and month and no NULL keys (see ``tidy_history``).
    ``growth_keys`` (default: ``keys``) names the segment whose pooled
    annual totals give the growth of each series. ``anchor_month`` defaults
    to the month before ``as_of``; pass :func:`anchor_month_column` to anchor
    some series on another month. ``chain=False`` forecasts every series
    from its seasonal means alone.
    """
    horizon.check_run_date(as_of)
    keys = list(keys)
    growth_keys = list(keys if growth_keys is None else growth_keys)
    if not keys or not growth_keys:
        raise ValueError("a forecast needs at least one series key and one growth key")
    missing = [c for c in [*keys, *growth_keys, MONTH, MOY, value_col] if c not in history.columns]
    if missing:
        raise ValueError(f"history lacks columns {missing}")
    if anchor_month is None:
        anchor_month = default_anchor_month(as_of)
    anchor_col = F.lit(anchor_month) if isinstance(anchor_month, date) else anchor_month

    # Series keys determine their segment, so the growth join on the segment
    # keys is many-to-one.
    seg_cols = [k for k in growth_keys if k not in keys]
    base = _base_rows(history, keys, seg_cols, anchor_col, value_col, chain)
    growth = mean_growth(history, growth_keys, value_col)
    base_g = base.join(growth.select(*growth_keys, "growth"), growth_keys, "left")
    start, end, base_year = horizon.bounds()
    base_g = base_g.withColumn("_months", horizon_months_of(F.col(MOY), start, end)).withColumn(
        "_base_year", base_year
    )

    expanded = base_g.select(
        *keys,
        *seg_cols,
        F.explode("_months").alias(MONTH),
        "method",
        "base",
        "growth",
        "_base_year",
    ).withColumn("uplift", F.pow(F.col("growth"), F.year(MONTH) - F.col("_base_year")))

    forecast = expanded.select(
        *keys, *seg_cols, MONTH, truncate_count(F.col("base") * F.col("uplift")).alias("forecast")
    )
    base_out = expanded.select(*keys, MONTH, "method", "base")

    # An empty horizon for a month of year is a NULL array; size() of NULL is
    # -1 in sessions with legacy settings, so it is spelled out.
    n_months = F.when(F.col("_months").isNull(), F.lit(0)).otherwise(F.size("_months"))
    diagnostics = base_g.groupBy(*keys).agg(
        F.max(F.col("anchor_value").isNotNull()).alias("has_anchor"),
        F.max("months_of_year").cast("int").alias("months_of_year"),
        F.max("method").alias("method"),
        F.max("growth").alias("growth"),
        F.sum(n_months).cast("long").alias("forecast_rows"),
        F.sum(F.when(F.col("growth").isNull(), n_months).otherwise(F.lit(0))).cast("long").alias(
            "null_forecasts"
        ),
    )

    uplifts = compound_uplift(growth.select(*growth_keys, "growth"), F.year(start), F.year(end), base_year)
    return ForecastResult(forecast, uplifts, diagnostics, base_out, growth)
