"""Every query with reference SQL returns what its SQL states, on the main and the odd extracts."""

from __future__ import annotations

import os
import tempfile

import pytest

from monthcast.plans import backtest, capacity, confidence, datasets, quality, report, run
from monthcast.plans.sql import reference_sql

from .conftest import assert_same_rows, data_dir, duck_for

QUERIES = {
    "ed_monthly_counts": datasets.ed_monthly_counts,
    "satellite_monthly_counts": datasets.satellite_monthly_counts,
    "ambulance_monthly_counts": datasets.ambulance_monthly_counts,
    "admissions_cohort": datasets.admissions_cohort,
    "admissions_monthly_counts": datasets.admissions_monthly_counts,
    "ed_history": datasets.ed_history,
    "satellite_history": datasets.satellite_history,
    "ambulance_history": datasets.ambulance_history,
    "admissions_history": datasets.admissions_history,
    "admissions_band_history": datasets.admissions_band_history,
    "ed_type_forecast": lambda s, d: datasets.ed_forecast(s, d).forecast,
    "satellite_site_forecast": lambda s, d: datasets.satellite_forecast(s, d).forecast,
    "ambulance_arrivals_forecast": lambda s, d: datasets.ambulance_forecast(s, d).forecast,
    "admissions_forecast": lambda s, d: datasets.admissions_forecast(s, d).forecast,
    "admissions_forecast_own_growth": datasets.admissions_forecast_own_growth,
    "admissions_band_forecast": report.admissions_band_forecast,
    "series_catalogue": report.series_catalogue,
    "series_coverage": report.series_coverage,
    "series_anchor": report.series_anchors,
    "seasonal_profile": report.seasonal_profile,
    "annualised_totals": report.annualised_segment_totals,
    "yoy_growth": report.segment_yoy_growth,
    "mean_growth": report.segment_mean_growth,
    "horizon_base": report.horizon_base,
    "forecast_diagnostics": report.forecast_diagnostics,
    "mean_base_forecast": report.mean_base_forecast,
    "combined_long_forecast": report.combined_long_forecast,
    "combined_uplifts": report.combined_uplifts,
    "calendar_unmatched_events": quality.calendar_unmatched_events,
    "rows_after_cutoff": quality.rows_after_cutoff,
    "duplicate_event_rows": quality.duplicate_event_rows,
    "unmapped_site_codes": quality.unmapped_site_codes,
    "unmapped_specialties": quality.unmapped_specialties,
    "specialty_name_variants": quality.specialty_name_variants,
    "legacy_month_text_mismatch": quality.legacy_month_text_mismatch,
    "admissions_cohort_funnel": quality.admissions_cohort_funnel,
    "year_exclusion_scenarios": backtest.year_exclusion_scenarios,
    "forecast_backtest": backtest.forecast_backtest,
    "forecast_spine": report.forecast_spine,
    "chained_base": report.chained_base,
    "closure_window_removed": quality.closure_window_removed,
    "source_overlap_months": quality.source_overlap_months,
    "admissions_forecast_folded_names": datasets.admissions_forecast_folded_names,
    "combined_year_grid": report.combined_year_grid,
    "grid_row_counts": report.grid_row_counts,
    "year_ordinal": report.year_ordinal,
    "combined_wide_forecast": report.combined_wide_forecast,
    "financial_year_totals": report.financial_year_totals,
    "forecast_ranges": confidence.forecast_ranges,
    "forecast_revision": confidence.forecast_revision,
    "low_month_windows": confidence.low_month_windows,
    "quiet_series": confidence.quiet_series,
    "ed_month_completion": confidence.ed_month_completion,
    "ed_daily_forecast": capacity.ed_daily_forecast,
    "ed_admission_conversion": capacity.ed_admission_conversion,
    "admissions_bed_forecast": capacity.admissions_bed_forecast,
    "recording_lag_profile": quality.recording_lag_profile,
    "monthly_forecast_run": lambda s, d: run.monthly_forecast_run(s, d, output_dir=tempfile.mkdtemp(prefix="run-")),
    "history_restatement": lambda s, d: run.history_restatement(s, d, output_dir=tempfile.mkdtemp(prefix="restate-")),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(data_dir(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} extracts")
    return path, duck_for(path)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, folder, name):
    path, con = folder
    sql = reference_sql()[name]
    expected = con.execute(sql).df()
    actual = QUERIES[name](spark, path).toPandas()
    assert_same_rows(actual, expected)


def test_every_statement_has_a_query():
    assert set(reference_sql()) - set(QUERIES) <= {"ed_counts_stream", "satellite_counts_stream"}
