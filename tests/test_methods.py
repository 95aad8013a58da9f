"""Level shifts, smoothed levels and reconciled forecasts, against plain versions and hand-worked cases."""

from __future__ import annotations

import math
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from monthcast.operators.forecast import Horizon
from monthcast.operators.shifts import cut_series, level_shifts
from monthcast.operators.smoothing import smoothed_levels
from monthcast.plans import datasets, methods, report, run
from monthcast.plans.config import DEFAULT_RUN

SCHEMA = "series string, month_start date, moy int, attendances long"


def months(n: int, start: int = 2015 * 12) -> list[date]:
    return [date(k // 12, k % 12 + 1, 1) for k in range(start, start + n)]


@pytest.mark.parametrize("seed", range(6))
def test_cuts_are_the_cheapest(seed):
    draw = np.random.default_rng(seed)
    x = np.cumsum(draw.integers(1, 3, 16)).astype(float)
    y = np.where(np.arange(16) < draw.integers(3, 13), 1.0, 2.0) + 0.2 * draw.normal(size=16)
    each = 3.0 * np.mean(np.diff(y) ** 2) / 2 * math.log(16)

    def cost(cuts):
        edges = [0, *cuts, 16]
        lines = [(x[a:b], y[a:b], np.polyfit(x[a:b], y[a:b], 1)) for a, b in zip(edges, edges[1:], strict=False)]
        return sum(((v - np.polyval(line, u)) ** 2).sum() + each for u, v, line in lines)

    options = [c for k in range(5) for c in combinations(range(3, 14), k) if all(b - a >= 3 for a, b in zip((0, *c), (*c, 16), strict=True))]
    assert tuple(cut_series(x, y, least=3)) == min(options, key=lambda c: (round(cost(c), 9), len(c), c))


def test_a_lasting_change_is_found(spark):
    """100 a month for four years, then 150; the other series only has seasons."""
    rows = [("a", m, m.month, 100 if i < 48 else 150) for i, m in enumerate(months(96))]
    rows += [("b", m, m.month, 10 * m.month) for m in months(96)]
    found = level_shifts(spark.createDataFrame(rows, SCHEMA), ["series"]).collect()
    assert [(r["series"], r["month_start"]) for r in found] == [("a", date(2019, 1, 1))]
    assert (found[0]["before"], found[0]["after"], found[0]["change"]) == pytest.approx((0.8, 1.2, 1.5))


def test_smoothed_levels_match_a_plain_fold(spark):
    draw = np.random.default_rng(3)
    rows = [(s, m, m.month, int(v)) for s in "abc" for m, v in zip(months(40), draw.integers(50, 150, 40), strict=True)]
    rows += [("one", date(2020, 5, 1), 5, 7)]
    got = {r["series"]: (r["level"], r["weight"], r["miss"]) for r in smoothed_levels(spark.createDataFrame(rows, SCHEMA), ["series"]).collect()}
    assert got.pop("one") == (1.0, 0.1, None)
    for series in "abc":
        own = [(moy, v) for s, _, moy, v in rows if s == series]
        means = {k: np.mean([v for moy, v in own if moy == k]) for k in range(1, 13)}
        options = []
        for weight in (k / 10 for k in range(1, 11)):
            level, misses = own[0][1] / means[own[0][0]], []
            for moy, v in own[1:]:
                d = v / means[moy]
                misses.append(abs(level - d) / d)
                level = weight * d + (1 - weight) * level
            options.append((round(np.mean(misses), 9), weight, level, np.mean(misses)))
        _, weight, level, miss = min(options)
        assert got[series] == pytest.approx((level, weight, miss))


def test_smoothed_forecast_covers_the_forecast_from_means(spark, sf001):
    smoothed = {tuple(r)[:3]: r for r in methods.smoothed_forecast(spark, sf001).collect()}
    means = {tuple(r)[:3]: r["forecast"] for r in report.mean_base_forecast(spark, sf001).collect()}
    assert set(smoothed) == set(means)
    assert all((r["forecast"] is None) == (means[k] is None) for k, r in smoothed.items())


def test_reconciled_forecasts_are_the_closest_that_agree(spark, sf001):
    rows = methods.reconciled_forecast(spark, sf001).collect()
    forecast = {tuple(r)[:3]: r["forecast"] for r in datasets.admissions_forecast(spark, sf001).forecast.select("specialty", "stay_band", "month_start", "forecast").collect()}
    assert {tuple(r)[:3]: r["forecast"] for r in rows} == forecast
    groups: dict = {}
    for r in rows:
        if r["forecast"] and r["band_forecast"] is not None:
            groups.setdefault((r["stay_band"], r["month_start"]), []).append(r)
        else:
            assert r["reconciled"] == r["forecast"]
    assert len(groups) == 2 * DEFAULT_RUN.horizon.months
    for group in groups.values():
        f = np.array([r["forecast"] for r in group], float)
        band = group[0]["band_forecast"]
        # The normal equations of the weighted least squares, solved as they stand.
        solved = np.linalg.solve(np.diag(1 / f) + 1 / max(band, 1), np.ones(len(f)) + band / max(band, 1))
        assert [r["reconciled"] for r in group] == pytest.approx(solved.tolist())


def test_the_method_that_missed_least_is_taken(spark):
    """Series a: the smoothed forecast was closest; b: a tie; c: one method lacks a forecast, so nothing is compared."""
    past = [("a", 120, 99, 110), ("b", 90, 90, 110), ("c", 120, None, 100)]
    now = [("a", 1, 2, 3), ("b", 1, 2, 3), ("c", 1, None, 3)]
    rows = [(1, 1, s, date(2025, 4, 1), *v) for s, *v in past] + [(0, 1, s, date(2025, 4, 1), *v) for s, *v in now]
    forecasts = spark.createDataFrame(rows, "years_back int, section int, series string, month_start date, chained long, smoothed long, mean long")
    actual = spark.createDataFrame([(1, s, date(2024, 4, 1), 100) for s in "abc"], "section int, series string, month_start date, attendances long")
    errors = methods.method_errors(forecasts, actual)
    assert {tuple(r)[1:] for r in errors.collect()} == {("a", 1, 0.2, 0.01, 0.1), ("b", 1, 0.1, 0.1, 0.1)}
    got = {r["series"]: (r["method"], r["error"], r["forecast"]) for r in methods.choose_method(forecasts, errors).collect()}
    assert got == {"a": ("smoothed", 0.01, 2), "b": ("chained", 0.1, 1), "c": ("chained", None, 1)}


def test_best_method_forecast_takes_over_the_chosen_forecast(spark, sf001, out_dir):
    best = run.best_method_forecast(spark, sf001, output_dir=out_dir).collect()
    own = {
        "chained": report.combined_long_forecast(spark, sf001),
        "smoothed": methods.smoothed_forecast(spark, sf001),
        "mean": report.mean_base_forecast(spark, sf001),
    }
    own = {m: {tuple(r)[:3]: r["forecast"] for r in df.collect()} for m, df in own.items()}
    assert {tuple(r)[:3] for r in best} == set(own["chained"]) and len(best) == len(own["chained"])
    assert all(r["forecast"] == own[r["method"]][tuple(r)[:3]] for r in best)
    assert len({r["method"] for r in best}) > 1
    # The same job run a year earlier by its own settings gives the forecasts compared as one year back.
    earlier = DEFAULT_RUN.with_(as_of=date(2023, 10, 15), horizon=Horizon(date(2024, 4, 1), date(2030, 3, 1)))
    history = report.sectioned_history(spark, sf001, DEFAULT_RUN.with_(drop_immature_month=False))
    back = methods.method_forecasts(history).where("years_back = 1").collect()
    for method, job in (("smoothed", methods.smoothed_forecast), ("mean", report.mean_base_forecast)):
        then = {(r["section"], r["series"], r["month_start"].replace(year=r["month_start"].year + 1)): r["forecast"] for r in job(spark, sf001, earlier).collect()}
        assert {(r["section"], r["series"], r["month_start"]): r[method] for r in back} == then
