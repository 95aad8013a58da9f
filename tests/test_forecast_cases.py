"""Hand-worked forecasts: chain, fallback to means, gaps, pooled growth and anchor overrides.

Run date 2024-01-15 (anchor month 2023-12), horizon 2024-04 to 2025-03,
calendar year 2020 excluded. A year's value applies to each of its months
unless stated.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from monthcast.operators import Horizon, anchor_month_column, forecast_demand, tidy_history
from monthcast.operators.reshape import rollup

AS_OF = date(2024, 1, 15)
HORIZON = Horizon(date(2024, 4, 1), date(2025, 3, 1))


def year_rows(series, year, value, overrides=None, skip=()):
    rows = []
    for m in range(1, 13):
        if m in skip:
            continue
        v = (overrides or {}).get(m, value)
        rows.append((series, date(year, m, 1), v))
    return rows


def counts_df(spark, rows, extra_key=None):
    df = spark.createDataFrame(rows, "series string, month_start date, attendances long")
    if extra_key:
        df = df.withColumn("segment", F.lit(extra_key))
    return df


def forecasts(result):
    return {(r["series"], r["month_start"]): r["forecast"] for r in result.forecast.collect()}


@pytest.fixture(scope="module")
def cases(spark):
    rows = []
    rows += year_rows("seasonal", 2022, 100, {7: 200})
    rows += year_rows("seasonal", 2023, 150, {7: 300, 12: 250})
    rows += year_rows("no_anchor", 2022, 40)
    rows += year_rows("no_anchor", 2023, 60, skip=(12,))
    rows += [("two_months", date(2022, 6, 1), 10), ("two_months", date(2022, 12, 1), 30)]
    rows += [("two_months", date(2023, 6, 1), 20), ("two_months", date(2023, 12, 1), 60)]
    for y, v in [(2019, 100), (2020, 5), (2021, 120), (2022, 120), (2023, 150)]:
        rows += year_rows("gap_year", y, v)
    rows += year_rows("flat", 2022, 7) + year_rows("flat", 2023, 7) + [("flat", date(2024, 1, 1), 1)]
    rows += year_rows("one_year", 2023, 10)
    history = tidy_history(counts_df(spark, rows), ["series"], AS_OF, exclude_year_list=(2020,))
    return forecast_demand(history, ["series"], AS_OF, HORIZON)


@pytest.mark.parametrize(
    "series, expected",
    [
        ("seasonal", {date(2024, 6, 1): 281, date(2024, 7, 1): 563, date(2024, 12, 1): 394, date(2025, 1, 1): 444}),
        ("no_anchor", {date(2024, 6, 1): 75, date(2024, 7, 1): 75, date(2024, 12, 1): 60, date(2025, 1, 1): 112}),
        ("two_months", {date(2024, 6, 1): 30, date(2024, 12, 1): 90}),
        ("gap_year", {date(2024, 6, 1): 172, date(2024, 7, 1): 172, date(2024, 12, 1): 172, date(2025, 1, 1): 198}),
        ("flat", {date(2024, 6, 1): 7, date(2024, 7, 1): 7, date(2024, 12, 1): 7, date(2025, 1, 1): 7}),
        ("one_year", {date(2024, 6, 1): None, date(2024, 7, 1): None, date(2024, 12, 1): None, date(2025, 1, 1): None}),
    ],
)
def test_hand_worked_forecasts(cases, series, expected):
    got = forecasts(cases)
    for month, value in expected.items():
        assert got[(series, month)] == value, (series, month)


def test_row_counts_and_methods(cases):
    diag = {r["series"]: r for r in cases.diagnostics.collect()}
    assert diag["seasonal"]["method"] == "chain" and diag["seasonal"]["forecast_rows"] == 12
    assert diag["no_anchor"]["method"] == "mean" and not diag["no_anchor"]["has_anchor"]
    assert diag["two_months"]["method"] == "mean" and diag["two_months"]["forecast_rows"] == 2
    assert diag["one_year"]["growth"] is None and diag["one_year"]["null_forecasts"] == 12
    assert diag["seasonal"]["growth"] == pytest.approx(41 / 26)
    assert diag["gap_year"]["growth"] == pytest.approx(23 / 20)


def test_uplift_compounds_per_horizon_year(cases):
    up = {(r["series"], r["year"]): r["uplift"] for r in cases.uplifts.collect()}
    assert up[("seasonal", 2024)] == pytest.approx(41 / 26)
    assert up[("seasonal", 2025)] == pytest.approx((41 / 26) ** 2)
    assert up[("one_year", 2025)] is None


def test_pooled_growth_and_rollup(spark):
    rows = year_rows("x", 2022, 100) + year_rows("x", 2023, 100) + year_rows("y", 2023, 20)
    history = tidy_history(counts_df(spark, rows, "both"), ["series", "segment"], AS_OF)
    result = forecast_demand(history, ["series"], AS_OF, HORIZON, growth_keys=["segment"])
    got = forecasts(result)
    assert got[("x", date(2024, 6, 1))] == 60 and got[("x", date(2025, 1, 1))] == 36
    assert got[("y", date(2024, 6, 1))] == 12 and got[("y", date(2025, 1, 1))] == 7
    rolled = {r["month_start"]: r["forecast"] for r in rollup(result.forecast, ["segment", "month_start"], "forecast").collect()}
    assert rolled[date(2024, 6, 1)] == 72 and rolled[date(2025, 1, 1)] == 43


def test_anchor_override_replaces_the_default_anchor(spark):
    rows = year_rows("seasonal", 2022, 100, {7: 200}) + year_rows("seasonal", 2023, 150, {7: 300}, skip=(12,))
    history = tidy_history(counts_df(spark, rows, "s"), ["series", "segment"], AS_OF)
    anchor = anchor_month_column(date(2023, 12, 1), [({"segment": "s"}, date(2023, 11, 1))])
    result = forecast_demand(history, ["series"], AS_OF, HORIZON, growth_keys=["series"], anchor_month=anchor)
    got = forecasts(result)
    assert got[("seasonal", date(2024, 6, 1))] == 226
    assert got[("seasonal", date(2024, 7, 1))] == 453
    assert got[("seasonal", date(2024, 12, 1))] == 181
    assert got[("seasonal", date(2025, 1, 1))] == 342


def test_truncation_rounds_floating_noise_first(spark):
    # 100 * 1.15 is 114.99999999999999 in binary floating point.
    from monthcast.functions import truncate_count

    row = spark.range(1).select(
        truncate_count(F.lit(100.0) * F.lit(1.15)).alias("kept"),
        (F.lit(100.0) * F.lit(1.15)).cast("long").alias("plain"),
    ).first()
    assert row["kept"] == 115 and row["plain"] == 114


def test_run_date_after_horizon_start_is_rejected(spark):
    history = tidy_history(counts_df(spark, year_rows("a", 2023, 1)), ["series"], AS_OF)
    with pytest.raises(ValueError):
        forecast_demand(history, ["series"], date(2024, 5, 2), HORIZON)


def test_run_date_in_first_horizon_month_is_allowed(spark):
    history = tidy_history(counts_df(spark, year_rows("a", 2023, 1)), ["series"], date(2024, 4, 3))
    result = forecast_demand(history, ["series"], date(2024, 4, 3), HORIZON)
    assert result.forecast.count() == 12


def test_diagnostics_do_not_depend_on_ansi_mode(spark):
    rows = year_rows("a", 2022, 5) + year_rows("a", 2023, 6)
    history = tidy_history(counts_df(spark, rows), ["series"], AS_OF)
    short = Horizon(date(2024, 4, 1), date(2024, 5, 1))
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        [row] = forecast_demand(history, ["series"], AS_OF, short).diagnostics.collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert row["forecast_rows"] == 2 and row["null_forecasts"] == 0
