"""The command line runs the monthly job and rejects a late run date."""

from __future__ import annotations

import os
from datetime import date

import pytest

from monthcast.__main__ import main, parse, run_settings


def test_cli_runs_the_monthly_job(spark, sf001, out_dir, capsys):
    main(["run", "--tables", sf001, "--as-of", "2024-10-15", "--output", out_dir])
    printed = capsys.readouterr().out
    assert "wide_forecast" in printed and "year_grid" in printed and "uplifts" in printed
    assert sorted(os.listdir(out_dir)) == ["history", "uplifts", "wide_forecast", "year_grid"]


def test_cli_sets_the_run():
    base = ["run", "--tables", "t", "--as-of", "2025-01-10", "--output", "o"]
    plain = run_settings(parse(base))
    assert (plain.exclude_years, plain.admissions_immature_month) == ((2020,), date(2024, 12, 1))
    given = run_settings(parse([*base, "--exclude-year", "2020", "--exclude-year", "2021", "--immature-month", "2024-11", "--one-plus-anchor", "2024-10"]))
    assert given.exclude_years == (2020, 2021)
    assert (given.admissions_immature_month, given.admissions_one_plus_anchor) == (date(2024, 11, 1), date(2024, 10, 1))
    none = run_settings(parse([*base, "--exclude-year", "0", "--immature-month", "none"]))
    assert (none.exclude_years, none.admissions_immature_month) == ((), None)


def test_cli_rejects_a_run_date_after_the_horizon_start(spark, sf001, out_dir):
    with pytest.raises(ValueError):
        main(["run", "--tables", sf001, "--as-of", "2025-05-02", "--output", out_dir])
    assert os.listdir(out_dir) == []


def test_cli_keeps_the_active_sessions_settings(spark, sf001, out_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    main(["run", "--tables", sf001, "--as-of", "2024-10-15", "--output", out_dir])
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
