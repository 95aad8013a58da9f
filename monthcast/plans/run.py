"""Jobs that store their outputs: the monthly forecasting run and the history store.

Stored outputs are kept per run date (see ``monthcast.sources.sinks``): a
rerun for the same date replaces that run's outputs and leaves other runs
intact. The monthly run first stores the stacked clean histories and then
forecasts from the stored copy, which cuts the lineage back to the event
scans: each source table is scanned once per run however many outputs use
it.
"""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators.forecast import ForecastResult
from monthcast.operators.history import MONTH, sort_series, upsert_rows
from monthcast.plans import confidence
from monthcast.plans import datasets as D
from monthcast.plans import methods as M
from monthcast.plans import report as R
from monthcast.plans.config import DEFAULT_RUN, ForecastRun
from monthcast.sources.tables import TableSource, source_name
from monthcast.sources.sinks import write_run_table
from monthcast.sources.storage import materialize, store_root


def output_root(spark: SparkSession, base_dir: TableSource, output_dir: str | None) -> str:
    """Where a run stores its outputs: without ``output_dir``, a folder of its own for each source of tables."""
    return output_dir or posixpath.join(store_root(spark), source_name(base_dir))


def _store(df: DataFrame, root: str, name: str, run_date: date, **kw) -> DataFrame:
    """Stores a small output and returns its rows, which do not change when a later run replaces the stored ones."""
    rows = materialize(df)
    keys = [c for c in ("section", "series", "segment", *D.ED_KEYS, "specialty", "stay_band", "year", "kind") if c in df.columns]
    write_run_table(sort_series(rows, keys), root, name, run_date, **kw)
    return rows


def store_forecast(
    result: ForecastResult, dataset: str, run: ForecastRun, root: str
) -> DataFrame:
    """Stores a dataset's forecast and uplift tables under the run date; returns the forecast."""
    _store(result.uplifts, root, f"{dataset}_uplifts", run.as_of)
    return _store(result.forecast, root, f"{dataset}_forecast", run.as_of)


def ed_type_forecast(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, output_dir: str | None = None):
    """Main ED attendances per department type over the horizon, stored under the run date."""
    return store_forecast(D.ed_forecast(spark, base_dir, run), "ed", run, output_root(spark, base_dir, output_dir))


def satellite_site_forecast(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, output_dir: str | None = None
):
    """Satellite-site attendances per department type and site, stored under the run date."""
    return store_forecast(D.satellite_forecast(spark, base_dir, run), "satellite", run, output_root(spark, base_dir, output_dir))


def ambulance_arrivals_forecast(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, output_dir: str | None = None
):
    """Ambulance arrivals at the main ED, stored under the run date."""
    return store_forecast(D.ambulance_forecast(spark, base_dir, run), "ambulance", run, output_root(spark, base_dir, output_dir))


def admissions_forecast(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, output_dir: str | None = None):
    """Non-elective admissions per specialty and stay band (growth pooled per band), stored."""
    return store_forecast(D.admissions_forecast(spark, base_dir, run), "admissions", run, output_root(spark, base_dir, output_dir))


def combined_uplifts(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, output_dir: str | None = None):
    """Every segment's uplift per horizon year, stored under the run date."""
    root = output_root(spark, base_dir, output_dir)
    uplifts = R.combined_uplifts(spark, base_dir, run)
    return _store(uplifts, root, "uplifts", run.as_of)


def combined_year_grid(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, output_dir: str | None = None):
    """The history-and-forecast grid, stored with one partition folder per series."""
    root = output_root(spark, base_dir, output_dir)
    grid = R.combined_year_grid(spark, base_dir, run)
    return _store(grid, root, "year_grid", run.as_of, partition_by=("series",))


def forecast_ranges(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, output_dir: str | None = None):
    """Every monthly forecast with its likely range, stored under the run date."""
    root = output_root(spark, base_dir, output_dir)
    return _store(confidence.forecast_ranges(spark, base_dir, run), root, "forecast_ranges", run.as_of)


def best_method_forecast(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, output_dir: str | None = None):
    """Every series forecast by whichever method missed least in its own past, stored with the errors of all methods."""
    root = output_root(spark, base_dir, output_dir)
    history = R.sectioned_history(spark, base_dir, run.with_(drop_immature_month=False))
    forecasts = materialize(M.method_forecasts(history, run))
    errors = _store(M.method_errors(forecasts, R.without_immature_month(history, run)), root, "method_errors", run.as_of)
    return _store(M.choose_method(forecasts, errors), root, "best_method_forecast", run.as_of)


def monthly_forecast_run(
    spark: SparkSession,
    base_dir: TableSource,
    run: ForecastRun = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Runs the whole monthly job and reports the row count of each stored output.

    Stores the stacked clean history, then the wide forecast, the year grid
    (one folder per series) and the uplifts under the run date. A run date
    whose month lies after the first horizon month is rejected before
    anything is read or written.
    """
    run.horizon.check_run_date(run.as_of)
    root = output_root(spark, base_dir, output_dir)
    history = _store(R.sectioned_history(spark, base_dir, run, materialized=False), root, "history", run.as_of)
    result = R.sectioned_forecast_from(history, run)
    result = result._replace(forecast=materialize(result.forecast))
    outputs = {
        "wide_forecast": (R.combined_wide_forecast_from(R.long_forecast_from(result), run), ()),
        "year_grid": (R.year_grid_from(history, result), ("series",)),
        "uplifts": (R.uplifts_from(result), ()),
    }
    counts = []
    for name, (df, partition_by) in outputs.items():
        rows = _store(df, root, name, run.as_of, partition_by=partition_by)
        counts.append((name, rows.count()))
    return spark.createDataFrame(counts, "output string, rows long")


def history_restatement(
    spark: SparkSession,
    base_dir: TableSource,
    run: ForecastRun = DEFAULT_RUN,
    previous_as_of: date = date(2024, 9, 15),
    output_dir: str | None = None,
) -> DataFrame:
    """Merges this run's main-ED history into the stored one and flags restated months.

    The previous history is what a run on ``previous_as_of`` saw: only
    current-system rows recorded before that day. It is stored under its run
    date; this run's history is merged into it (changed months replaced, new
    months added, months no longer present kept) and stored under this run's
    date. A month is restated when its count differs, a missing side counting
    as different.
    """
    root = output_root(spark, base_dir, output_dir)
    keys = [*D.ED_KEYS, MONTH]
    previous, current = D.ed_histories_before_and_now(spark, base_dir, run, previous_as_of)
    _store(previous, root, "ed_history", previous_as_of)
    _store(upsert_rows(previous, current, keys), root, "ed_history", run.as_of)
    p = previous.select(*keys, F.col("attendances").alias("previous"))
    c = current.select(*keys, F.col("attendances").alias("current"))
    return p.join(c, keys, "full").select(
        *keys, "previous", "current", (~F.col("previous").eqNullSafe(F.col("current"))).alias("restated")
    )
