"""Laws of the forecast: they hold for any history, checked on generated and real ones."""

from __future__ import annotations

import math
import os
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthcast.operators import Horizon, chained_base, forecast_demand, seasonal_profile, tidy_history
from monthcast.plans import report
from monthcast.plans.config import DEFAULT_RUN

AS_OF = date(2024, 1, 15)
HORIZON = Horizon(date(2024, 4, 1), date(2026, 3, 1))


def _history(spark, values):
    rows = []
    for i, v in enumerate(values):
        y, m = divmod(i, 12)
        rows.append(("s", date(2021 + y, m + 1, 1), v))
    df = spark.createDataFrame(rows, "series string, month_start date, attendances long")
    return tidy_history(df, ["series"], AS_OF, exclude_year_list=())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=1, max_value=500), min_size=36, max_size=36))
def test_chain_equals_closed_form(spark, values):
    history = _history(spark, values)
    anchor = date(2023, 12, 1)
    chained = {r["month_start"]: r["base"] for r in chained_base(history, ["series"], anchor, HORIZON).collect()}
    closed = {r["month_start"]: r["base"] for r in forecast_demand(history, ["series"], AS_OF, HORIZON).base.collect()}
    assert closed
    for month, base in closed.items():
        assert math.isclose(chained[month], base, rel_tol=1e-9)


def test_constant_history_forecasts_itself(spark):
    history = _history(spark, [40] * 36)
    result = forecast_demand(history, ["series"], AS_OF, HORIZON)
    assert {r["forecast"] for r in result.forecast.collect()} == {40}


def test_ratios_multiply_to_one_on_real_histories(spark, sf001):
    profile = report.seasonal_profile(spark, sf001)
    products = profile.groupBy("section", "series").agg(F.product("ratio").alias("p")).collect()
    assert products
    for r in products:
        assert math.isclose(r["p"], 1.0, rel_tol=1e-9)


def test_result_does_not_depend_on_partitioning(spark, sf001):
    base = report.combined_long_forecast(spark, sf001)
    expected = sorted(base.collect())
    history = report.sectioned_history(spark, sf001).repartition(3, "moy")
    again = report.long_forecast_from(report.sectioned_forecast_from(history, DEFAULT_RUN))
    assert sorted(again.collect()) == expected


def test_rollups_equal_sum_of_children(spark, sf001):
    from monthcast.plans import datasets

    spec = datasets.admissions_forecast(spark, sf001).forecast
    band = report.admissions_band_forecast(spark, sf001)
    total_children = spec.agg(F.sum("forecast")).first()[0]
    total_band = band.agg(F.sum("forecast")).first()[0]
    assert total_children == total_band


def test_folded_names_do_not_depend_on_spelling(spark, sf001, tmp_path):
    """Changing a specialty name's case or trailing spaces leaves the folded forecast unchanged."""
    from monthcast.plans import datasets

    folder = tmp_path / "respelled"
    folder.mkdir()
    for name in ("date_dim", "specialty_map"):
        (folder / f"{name}.parquet").symlink_to(os.path.join(sf001, f"{name}.parquet"))
    episodes = spark.read.parquet(os.path.join(sf001, "inpatient_episodes.parquet"))
    respelled = episodes.withColumn(
        "specialty", F.when(F.col("episode_id") % 2 == 0, F.concat(F.upper("specialty"), F.lit("  "))).otherwise(F.col("specialty"))
    )
    respelled.write.parquet(str(folder / "inpatient_episodes.parquet"))
    a = sorted(datasets.admissions_forecast_folded_names(spark, sf001).collect())
    b = sorted(datasets.admissions_forecast_folded_names(spark, str(folder)).collect())
    assert a == b


def test_seasonal_profile_single_month_ratio_is_one(spark):
    df = spark.createDataFrame([("s", date(2022, 3, 1), 3, 10)], "series string, month_start date, moy int, attendances long")
    [row] = seasonal_profile(df, ["series"]).collect()
    assert row["ratio"] == 1.0
