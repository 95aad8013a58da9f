"""Months at which a series changes its level for good."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.operators.history import MONTH, MOY


def _line_errors(x: np.ndarray, y: np.ndarray, ends: int, least: int) -> np.ndarray:
    """The summed squared distance from its own best straight line of every stretch of at least ``least`` rows up to ``ends``."""
    starts = np.arange(ends - least + 1)
    # Places are measured from the last row, which keeps the sums small.
    u, v = x[:ends] - x[ends - 1], y[:ends]
    n = ends - starts

    def sums(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1][starts]

    su, sv = sums(u), sums(v)
    suu, suv, svv = sums(u * u) - su * su / n, sums(u * v) - su * sv / n, sums(v * v) - sv * sv / n
    return np.maximum(svv - np.divide(suv**2, suu, out=np.zeros_like(suu), where=suu > 0), 0)


def cut_series(x: np.ndarray, y: np.ndarray, least: int = 12, penalty: float = 3.0) -> list[int]:
    """The first rows of the stretches after the first, chosen for the smallest total cost.

    Every stretch costs its squared distance from its own straight line, and
    ``penalty`` times the noise times the logarithm of the number of rows. The
    best cuts of each beginning of the series are built on those of shorter
    ones. Costs are compared to 9 places; then fewer and earlier cuts win.
    """
    n = len(y)
    if n < 2 * least:
        return []
    each = penalty * np.mean(np.diff(y) ** 2) / 2 * math.log(n)
    best: dict[int, tuple[float, int, tuple[int, ...]]] = {0: (0.0, 0, ())}
    for end in range(least, n + 1):
        errors = _line_errors(x, y, end, least)
        options = [
            (best[start][0] + errors[start] + each, best[start][1] + 1, best[start][2] + ((start,) if start else ()))
            for start in range(end - least + 1)
            if start in best
        ]
        best[end] = min(options, key=lambda option: (round(option[0], 9), *option[1:]))
    return list(best[n][2])


def level_shifts(
    history: DataFrame, keys: Sequence[str], value_col: str = "attendances", least: int = 12, penalty: float = 3.0
) -> DataFrame:
    """Each month at which a series starts a new level: ``keys..., month_start, before, after, change``.

    Values are divided by the series' mean of the same month of year, so that
    seasons are no shifts. ``before`` and ``after`` are what the lines on both
    sides say for that month. A series holds one row a month, so each fits one task.
    """
    schema = history.select(*keys, MONTH).schema.add("before", "double").add("after", "double").add("change", "double")

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(MONTH)
        months = pd.to_datetime(series[MONTH])
        x = (months.dt.year * 12 + months.dt.month).to_numpy(float)
        y = (series[value_col] / series.groupby(MOY)[value_col].transform("mean")).to_numpy(float)
        cuts = [0, *cut_series(x, y, least, penalty), len(y)]
        lines = [np.polyfit(x[a:b] - x[a], y[a:b], 1) if len(cuts) > 2 else None for a, b in zip(cuts, cuts[1:], strict=False)]
        rows = []
        for i in range(1, len(lines)):
            at = cuts[i]
            before, after = np.polyval(lines[i - 1], x[at] - x[cuts[i - 1]]), lines[i][1]
            rows.append((*series.iloc[at][[*keys, MONTH]], before, after, after / before))
        return pd.DataFrame(rows, columns=schema.names)

    return history.select(*keys, MONTH, MOY, F.col(value_col).cast("double").alias(value_col)).groupBy(*keys).applyInPandas(shifts, schema)
