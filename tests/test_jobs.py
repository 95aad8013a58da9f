"""Stored outputs, reruns, the history store, the streaming counter and plan shape."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from monthcast.functions import add_months
from monthcast.operators import Horizon, forecast_demand
from monthcast.plans import backtest, datasets, quality, report, run
from monthcast.plans.config import DEFAULT_RUN
from monthcast.sources import read_run_table, read_table
from monthcast.sources.tables import Tables, source_name
from monthcast.streaming.counts import ed_counts_from_feed, late_month_alerts_from_feed, read_count_store


def test_monthly_run_stores_three_outputs_and_reruns_replace(spark, sf001, out_dir):
    counts = {r["output"]: r["rows"] for r in run.monthly_forecast_run(spark, sf001, output_dir=out_dir).collect()}
    wide = report.combined_wide_forecast(spark, sf001)
    assert counts["wide_forecast"] == wide.count()
    assert counts["uplifts"] == report.combined_uplifts(spark, sf001).count()
    assert counts["year_grid"] == report.combined_year_grid(spark, sf001).count()
    # One folder per series in the stored grid.
    grid_dir = os.path.join(out_dir, "year_grid", f"run_date={DEFAULT_RUN.as_of.isoformat()}")
    series_dirs = [d for d in os.listdir(grid_dir) if d.startswith("series=")]
    assert len(series_dirs) == report.combined_year_grid(spark, sf001).select("series").distinct().count()

    other = DEFAULT_RUN.with_(as_of=date(2024, 9, 20))
    run.monthly_forecast_run(spark, sf001, other, output_dir=out_dir)
    again = {r["output"]: r["rows"] for r in run.monthly_forecast_run(spark, sf001, output_dir=out_dir).collect()}
    assert again == counts
    uplift_schema = report.combined_uplifts(spark, sf001).schema
    stored = read_run_table(spark, out_dir, "uplifts", uplift_schema)
    per_run = {r["run_date"]: r["count"] for r in stored.groupBy("run_date").count().collect()}
    assert set(per_run) == {DEFAULT_RUN.as_of, other.as_of}
    assert per_run[DEFAULT_RUN.as_of] == counts["uplifts"]


def test_run_date_after_horizon_start_writes_nothing(spark, sf001, out_dir):
    late = DEFAULT_RUN.with_(as_of=date(2025, 5, 2))
    with pytest.raises(ValueError):
        run.monthly_forecast_run(spark, sf001, late, output_dir=out_dir)
    assert os.listdir(out_dir) == []


def test_history_restatement_merges_into_store(spark, sf001, out_dir):
    result = run.history_restatement(spark, sf001, output_dir=out_dir).cache()
    current = datasets.ed_history(spark, sf001)
    assert result.filter(F.col("current").isNotNull()).count() == current.count()
    # Months only the new run has (September 2024) are restated.
    assert result.filter((F.col("month_start") == date(2024, 9, 1)) & ~F.col("restated")).count() == 0
    schema = current.schema
    merged = read_run_table(spark, out_dir, "ed_history", schema, DEFAULT_RUN.as_of)
    previous_only = result.filter(F.col("current").isNull()).count()
    assert merged.count() == current.count() + previous_only


def test_stream_counts_equal_batch_counts_after_restarts(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    work = str(tmp_path / "work")
    events = read_table(spark, sf001, "ed_attendances")
    # Two drops of files, with a stop and a restart in between; then a rerun with nothing new.
    events.filter(F.col("recorded_ts") < "2022-01-01").write.parquet(feed)
    ed_counts_from_feed(spark, feed, sf001, work)
    events.filter(F.col("recorded_ts") >= "2022-01-01").write.mode("append").parquet(feed)
    ed_counts_from_feed(spark, feed, sf001, work)
    streamed = ed_counts_from_feed(spark, feed, sf001, work)
    batch = datasets.ed_monthly_counts(spark, sf001).filter(F.col("source") == "current").drop("source")
    assert sorted(streamed.collect(), key=key) == sorted(batch.select(*streamed.columns).collect(), key=key)


@pytest.mark.parametrize("late_first", [False, True])
def test_late_rows_raise_one_alert_in_any_order(spark, sf001, tmp_path, late_first):
    """50 made-up rows of May in time and 3 late ones: the second is the first above 2 percent. Type 03 stays below."""
    schema = read_table(spark, sf001, "ed_attendances").schema
    may = [(kind, datetime(2024, 5, 20)) for kind in ["01"] * 50 + ["03"] * 50]
    late = [("01", datetime(2024, 7, day)) for day in (9, 1, 4)] + [("03", datetime(2024, 6, 15))]
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    for drop in (late, may) if late_first else (may, late):
        rows = [{"attendance_id": i, "patient_id": i, "arrival_date": date(2024, 5, 9), "department_type": k, "recorded_ts": at} for i, (k, at) in enumerate(drop)]
        spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema).write.mode("append").parquet(feed)
        alerts = late_month_alerts_from_feed(spark, feed, sf001, work)
    assert [tuple(r) for r in alerts.collect()] == [(date(2024, 5, 1), "01", 50, 3, datetime(2024, 7, 4))]


def key(row) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def test_backtest_compares_with_actuals(spark, sf001):
    rows = backtest.forecast_backtest(spark, sf001).collect()
    assert rows and all(r["month_start"] >= date(2024, 4, 1) for r in rows)
    for r in rows:
        if r["actual"]:
            assert r["abs_pct_error"] == pytest.approx(abs(r["forecast"] - r["actual"]) / r["actual"])


def test_rolling_origin_accuracy_covers_every_section(spark, sf001):
    acc = backtest.rolling_origin_accuracy(spark, sf001, lead_months=3)
    sections = {r["section"] for r in acc.collect()}
    assert sections == {1, 2, 3, 4}


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_forecast_plan_stays_in_the_jvm_without_pairs(spark, sf001):
    plan = _plan(datasets.admissions_forecast(spark, sf001).forecast)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_source_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = datasets.ed_monthly_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(campus,MH)" in plan
    assert "GreaterThanOrEqual(arrival_year_month,201101)" in plan
    cohort = datasets.admissions_cohort(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(start_site,xq950)" in cohort and "EqualTo(first_episode,Y)" in cohort


def test_calendar_lookup_is_a_broadcast(spark, sf001):
    plan = _plan(datasets.ed_monthly_counts(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_horizon_months_follow_the_parameter(spark, sf001):
    short = DEFAULT_RUN.with_(horizon=Horizon(date(2025, 4, 1), date(2025, 6, 1)))
    fc = datasets.ed_forecast(spark, sf001, short).forecast
    assert {r["month_start"] for r in fc.select("month_start").distinct().collect()} == {
        date(2025, 4, 1),
        date(2025, 5, 1),
        date(2025, 6, 1),
    }


def test_repeats_on_identity_equal_repeats_on_all_columns(spark, sf001):
    by_id = sorted(quality.duplicate_event_rows(spark, sf001).collect())
    by_row = sorted(quality.duplicate_event_rows(spark, sf001, trust_identity=False).collect())
    assert by_id == by_row


def test_shared_ed_count_gives_the_same_histories(spark, sf001):
    both = datasets.main_ed_and_ambulance_history(spark, sf001)
    ed = both.filter(F.col("section") == 1).select(
        F.col("key").alias("department_type"), F.lit("Main ED").alias("site"), "month_start", "moy", "attendances"
    )
    amb = both.filter(F.col("section") == 3).select(F.col("key").alias("series"), "month_start", "moy", "attendances")
    assert sorted(ed.collect()) == sorted(datasets.ed_history(spark, sf001).collect())
    assert sorted(amb.collect()) == sorted(datasets.ambulance_history(spark, sf001).collect())


def test_rolling_origins_equal_one_forecast_per_origin(spark, sf001):
    """The many-origin plan gives, for each origin, the forecast made from that origin alone."""
    history = report.sectioned_history(spark, sf001)
    errors = backtest.rolling_errors_from(history, date(2023, 10, 1)).cache()
    for origin in (date(2011, 3, 1), date(2019, 6, 1), date(2021, 1, 1), date(2023, 1, 1)):
        alone = forecast_demand(
            history.filter(F.col("month_start") < F.lit(origin)),
            report.SERIES_KEYS,
            origin,
            Horizon(origin, add_months(origin, 11)),
            growth_keys=report.SEGMENT_KEYS,
            anchor_month=add_months(origin, -1),
        ).forecast.select(*report.SERIES_KEYS, "month_start", "forecast")
        many = errors.filter(F.col("origin") == F.lit(origin)).select(*report.SERIES_KEYS, "month_start", "forecast")
        assert sorted(many.collect(), key=key) == sorted(alone.collect(), key=key)
        assert many.count() > 0


def test_rolling_errors_leave_out_the_incomplete_month(spark, sf001):
    errors = backtest.rolling_origin_errors(spark, sf001)
    late = errors.filter((F.col("month_start") == date(2024, 9, 1)) & F.col("series").endswith("1+ Day LoS"))
    assert late.count() > 0 and late.filter(F.col("actual").isNotNull()).count() == 0
    assert errors.agg(F.min("origin")).first()[0] < date(2012, 1, 1)


def test_accuracy_measures_by_hand(spark):
    rows = [
        (date(2020, 1, 1), 1, "a", 1, 110, 100),  # off by +10, 10%
        (date(2020, 1, 1), 1, "b", 1, 30, 50),  # off by -20, 40%
        (date(2020, 2, 1), 1, "a", 1, 50, 50),  # exact
        (date(2020, 2, 1), 1, "b", 1, None, 50),  # no forecast: not compared
        (date(2020, 3, 1), 1, "b", 1, 50, None),  # no actual: not compared
    ]
    errors = spark.createDataFrame(rows, "origin date, section int, series string, lead int, forecast long, actual long")
    errors = errors.withColumn("abs_pct_error", backtest.abs_pct_error())
    [row] = backtest.accuracy_of(errors).collect()
    assert (row["forecasts"], row["origins"]) == (3, 2)
    assert row["mape"] == pytest.approx((0.1 + 0.4 + 0) / 3)
    assert row["wape"] == pytest.approx(30 / 200)
    assert row["bias"] == pytest.approx(-10 / 200)


def test_stored_results_stay_readable_after_other_runs(spark, sf001):
    """Results keep their rows when later runs, or runs over other extracts, store outputs of the same name."""
    smaller = os.path.join(os.path.dirname(sf001), "sf0.001")
    uplifts = run.combined_uplifts(spark, sf001)
    expected = sorted(uplifts.collect(), key=key)
    first = run.ed_type_forecast(spark, sf001)
    forecast = sorted(first.collect(), key=key)
    counts = run.monthly_forecast_run(spark, sf001)
    run.ed_type_forecast(spark, smaller)
    assert sorted(uplifts.collect(), key=key) == expected
    assert sorted(first.collect(), key=key) == forecast
    assert {r["output"]: r["rows"] for r in counts.collect()}["uplifts"] == len(expected)
    assert source_name(sf001) != source_name(smaller)


@pytest.mark.parametrize(
    ("as_of", "immature", "anchor"),
    [
        (date(2024, 8, 20), date(2024, 7, 1), date(2024, 6, 1)),
        (date(2024, 10, 15), date(2024, 9, 1), date(2024, 8, 1)),
        (date(2025, 1, 10), date(2024, 12, 1), date(2024, 11, 1)),
    ],
)
def test_immature_month_follows_the_run_date(as_of, immature, anchor):
    settings = DEFAULT_RUN.with_(as_of=as_of)
    assert (settings.admissions_immature_month, settings.admissions_one_plus_anchor) == (immature, anchor)
    kept = settings.with_(drop_immature_month=False)
    assert (kept.admissions_windows, kept.admissions_one_plus_anchor) == ((), settings.anchor_month)
    assert settings.with_(one_plus_anchor=date(2024, 3, 1)).admissions_one_plus_anchor == date(2024, 3, 1)


def test_earlier_run_date_finds_anchors_for_longer_stays(spark, sf001):
    earlier = DEFAULT_RUN.with_(as_of=date(2024, 8, 20))
    anchors = report.series_anchors(spark, sf001, earlier).filter(F.col("series").endswith("1+ Day LoS")).collect()
    assert anchors and {r["anchor_month"] for r in anchors} == {date(2024, 6, 1)}


def test_lag_profile_leaves_out_wrong_and_recent_dates(spark, tmp_path):
    rows = [
        (date(2023, 1, 1), datetime(2023, 1, 1, 9)),
        (date(2023, 1, 1), datetime(2023, 1, 5, 9)),
        (date(1900, 1, 1), datetime(2023, 1, 5, 9)),
        (date(2204, 10, 3), datetime(2023, 1, 5, 9)),
        (date(2024, 10, 1), datetime(2024, 10, 1, 9)),  # too recent to have shown a long lag
        (None, datetime(2023, 1, 5, 9)),
    ]
    events = spark.createDataFrame([(i, i, d, "01", t) for i, (d, t) in enumerate(rows)],
        "attendance_id long, patient_id long, arrival_date date, department_type string, recorded_ts timestamp_ntz")
    events.write.parquet(str(tmp_path / "ed_attendances.parquet"))
    found = quality.recording_lag_profile(spark, str(tmp_path)).collect()
    assert {(r["lag_days_from"], r["rows"], r["cumulative_share"]) for r in found} == {(0, 1, 0.5), (2, 1, 1.0)}


def test_stream_over_an_empty_feed_gives_no_counts(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    read_table(spark, sf001, "ed_attendances").limit(0).write.parquet(feed)
    assert ed_counts_from_feed(spark, feed, sf001, str(tmp_path / "work")).count() == 0


def test_stream_in_many_small_batches_counts_every_row_once(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    events = read_table(spark, sf001, "ed_attendances")
    events.repartition(6).write.parquet(feed)
    streamed = ed_counts_from_feed(spark, feed, sf001, str(tmp_path / "work"), max_files_per_trigger=1)
    batch = datasets.ed_monthly_counts(spark, sf001).filter(F.col("source") == "current").drop("source")
    assert sorted(streamed.collect(), key=key) == sorted(batch.select(*streamed.columns).collect(), key=key)
    assert len(list((tmp_path / "work" / "store").rglob("batch_id=*"))) == 6


def test_stream_store_is_read_from_the_latest_whole_batch(spark, sf001, tmp_path):
    feed, work = str(tmp_path / "feed"), tmp_path / "work"
    events = read_table(spark, sf001, "ed_attendances").repartition(8).cache()
    settings = {"max_files_per_trigger": 1, "whole_every": 3}
    events.filter("attendance_id % 2 = 0").write.parquet(feed)
    ed_counts_from_feed(spark, feed, sf001, str(work), **settings)
    assert list((work / "store" / "whole=1").iterdir())
    # Batches before the latest whole one are not needed any more: the restarted stream reads the same without them.
    latest = max(int(p.name.removeprefix("batch_id=")) for p in (work / "store" / "whole=1").glob("batch_id=*"))
    for old in (work / "store").rglob("batch_id=*"):
        if int(old.name.removeprefix("batch_id=")) < latest:
            old.rename(tmp_path / f"set-aside-{old.name}")
    events.filter("attendance_id % 2 = 1").write.mode("append").parquet(feed)
    streamed = ed_counts_from_feed(spark, feed, sf001, str(work), **settings)
    batch = datasets.ed_monthly_counts(spark, sf001).filter(F.col("source") == "current").drop("source")
    assert sorted(streamed.collect(), key=key) == sorted(batch.select(*streamed.columns).collect(), key=key)


def test_a_damaged_stream_store_is_an_error(spark, tmp_path):
    (tmp_path / "whole=0").mkdir()
    (tmp_path / "whole=0" / "part-0.parquet").write_bytes(b"made up: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_count_store(spark, str(tmp_path), ["k"], [StringType()]).collect()


def _scanned_tables(df) -> list[str]:
    import re

    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sorted(re.findall(r"/(\w+)\.parquet\]", plan))


def test_each_event_table_is_read_once_for_the_stacked_history(spark, sf001):
    scanned = _scanned_tables(report.sectioned_history(spark, sf001, materialized=False))
    for table in (
        "ed_attendances",
        "ed_legacy_attendances",
        "utc_attendances",
        "miu_attendances",
        "miu_legacy_attendances",
        "inpatient_episodes",
    ):
        assert scanned.count(table) == 1, scanned


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, tables, out: run.history_restatement(spark, tables, output_dir=out),
        lambda spark, tables, out: quality.source_overlap_months(spark, tables),
        lambda spark, tables, out: backtest.forecast_backtest(spark, tables),
        lambda spark, tables, out: backtest.year_exclusion_scenarios(spark, tables),
    ],
    ids=["restatement", "overlap", "backtest", "scenarios"],
)
def test_jobs_read_each_ed_table_once(spark, sf001, out_dir, monkeypatch, job):
    """Counts the reads over the whole job, steps that are stored on the way included."""
    read: list[str] = []
    original = Tables.read

    def counted(self, name):
        read.append(name)
        return original(self, name)

    monkeypatch.setattr(Tables, "read", counted)
    scans = _scanned_tables(job(spark, sf001, out_dir))
    assert read.count("ed_attendances") == read.count("ed_legacy_attendances") == 1
    assert not {"ed_attendances", "ed_legacy_attendances"} & set(scans), "the result must come from the stored counts"


def test_history_cutoff_reaches_the_event_scans(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = datasets.ed_history(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(arrival_date,2024-10-01)" in plan
    assert "Or(LessThan(arrival_date,2020-01-01),GreaterThanOrEqual(arrival_date,2021-01-01))" in plan
    raw = datasets.ed_monthly_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(arrival_date,2024-10-01)" not in raw
