"""The small operators, on rows built here (odd rows included)."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from monthcast.functions import (
    add_months,
    format_iso_date,
    month_sequence,
    pack_keys,
    series_label,
    timestamp_literal,
    unpack_keys,
)
from monthcast.operators import (
    MonthWindow,
    count_by_month,
    decode_codes,
    exclude_windows,
    forecast_spine,
    latest_month,
    pivot_year_grid,
    tidy_history,
    union_by_name,
    upsert_rows,
    Horizon,
)


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (1, date(2024, 1, 3), "01"),
        (2, date(2024, 1, 3), "01"),
        (2, date(2024, 1, 3), "01"),  # an exact repeat counts twice
        (3, None, "01"),  # no date: NULL month
        (4, date(1900, 1, 1), "03"),  # outside the calendar: NULL month
        (5, date(2024, 2, 29), None),  # NULL key: its own group
    ]
    return spark.createDataFrame(rows, "id long, d date, t string")


@pytest.fixture(scope="module")
def calendar(spark):
    days = spark.sql("SELECT explode(sequence(DATE'2023-01-01', DATE'2024-12-31')) AS calendar_date")
    return days.withColumn("month_start", F.trunc("calendar_date", "month"))


def test_calendar_lookup_and_counts(events, calendar):
    got = {(r["month_start"], r["t"]): r["n"] for r in count_by_month(events, F.col("d"), ["t"], calendar, "n").collect()}
    assert got == {(date(2024, 1, 1), "01"): 3, (None, "01"): 1, (None, "03"): 1, (date(2024, 2, 1), None): 1}


def test_decode_is_exact_unless_a_collation_is_given(spark):
    df = spark.createDataFrame([("XQ922",), ("xq922 ",), ("XQ999",), (None,)], "c string")
    mapping = {"XQ922": "Westcombe MIU"}
    exact = [r[0] for r in df.select(decode_codes("c", mapping)).collect()]
    folded = [r[0] for r in df.select(decode_codes("c", mapping, "UTF8_LCASE_RTRIM")).collect()]
    assert exact == ["Westcombe MIU", None, None, None]
    assert folded == ["Westcombe MIU", "Westcombe MIU", None, None]


def test_windows_remove_only_their_months_and_keys(spark):
    hist = spark.createDataFrame(
        [("03", date(2020, 9, 1), 1), ("03", date(2020, 10, 1), 2), ("01", date(2020, 10, 1), 3), (None, date(2020, 10, 1), 4)],
        "k string, month_start date, v long",
    )
    listed = exclude_windows(hist, [MonthWindow("k", "03", date(2020, 10, 1), date(2023, 6, 1))])
    assert {r["v"] for r in listed.collect()} == {1, 3, 4}


def test_tidy_drops_incomplete_excluded_and_null_rows(spark):
    counts = spark.createDataFrame(
        [
            ("a", date(2019, 5, 1), 1),
            ("a", date(2019, 5, 1), 2),  # a second source for the same month: summed
            ("a", date(2020, 5, 1), 9),  # excluded year
            ("a", date(2024, 10, 1), 9),  # the incomplete run month
            ("a", None, 9),
            (None, date(2019, 5, 1), 9),
        ],
        "k string, month_start date, n long",
    )
    rows = tidy_history(counts, ["k"], date(2024, 10, 15), value_col="n").collect()
    assert [(r["k"], r["month_start"], r["moy"], r["attendances"]) for r in rows] == [("a", date(2019, 5, 1), 5, 3)]


def test_latest_month_and_spine(spark):
    hist = spark.createDataFrame([("a", date(2024, 8, 1)), ("a", date(2024, 6, 1))], "k string, month_start date")
    [row] = latest_month(hist, ["k"]).collect()
    assert row["last_month"] == date(2024, 8, 1) and row["next_month"] == date(2024, 9, 1)
    anchors = spark.createDataFrame([("a", date(2024, 8, 1)), ("late", date(2026, 1, 1))], "k string, anchor_month date")
    spine = forecast_spine(anchors, ["k"], Horizon(date(2025, 4, 1), date(2025, 6, 1))).collect()
    months = [(r["k"], r["month_start"], r["phase"]) for r in spine]
    assert months[0] == ("a", date(2024, 9, 1), "interim")
    assert months[-1] == ("a", date(2025, 6, 1), "forecast")
    assert len(months) == 10  # September 2024 to June 2025; the late anchor has no months


def test_upsert_replaces_and_adds(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    incoming = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v long")
    assert sorted(tuple(r) for r in upsert_rows(stored, incoming, ["k"]).collect()) == [("a", 1), ("b", 20), ("c", 30)]


def test_year_grid_rejects_duplicate_cells(spark):
    cells = spark.createDataFrame([("s", date(2024, 1, 1), 1), ("s", date(2024, 1, 1), 2)], "series string, month_start date, v long")
    with pytest.raises(Exception, match="duplicate cells"):
        pivot_year_grid(cells, ["series"], "v").collect()


def test_keys_labels_and_dates(spark):
    df = spark.createDataFrame([("01", "Main ED")], "t string, site string")
    packed = df.select(pack_keys(["t", "site"]).alias("g"))
    assert tuple(packed.select(*unpack_keys("g", ["t", "site"])).first()) == ("01", "Main ED")
    assert df.select(series_label("t", "site")).first()[0] == "01 Main ED"
    row = spark.range(1).select(
        timestamp_literal("01-JUN-2022 23:59:59", "dd-MMM-yyyy HH:mm:ss").alias("ts"),
        format_iso_date(F.lit(date(2025, 4, 1))).alias("label"),
        month_sequence(F.lit(date(2025, 3, 1)), F.lit(date(2025, 1, 1))).alias("empty"),
    ).first()
    assert row["ts"] == datetime(2022, 6, 1, 23, 59, 59)
    assert row["label"] == "2025-04-01" and row["empty"] is None
    assert add_months(date(2024, 11, 1), 3) == date(2025, 2, 1)


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "n long, s string")
    b = spark.createDataFrame([(2,)], "n long")
    assert sorted(tuple(r) for r in union_by_name([a, b]).collect()) == [(1, "x"), (2, None)]


def test_monthly_counts_on_timestamps(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 31, 23, 59), "a"), (datetime(2024, 2, 1, 0, 0), "a"), (None, "b")],
        "ts timestamp_ntz, k string",
    )
    from monthcast.operators import monthly_counts

    got = {(r["month_start"], r["k"]): r["n"] for r in monthly_counts(df, "ts", ["k"], name="n").collect()}
    assert got == {(date(2024, 1, 1), "a"): 1, (date(2024, 2, 1), "a"): 1, (None, "b"): 1}


def test_counts_combine_map_side_before_any_shuffle(spark, calendar):
    # One key holds a third of the rows.
    rows = [(i, date(2024, 1, 1 + i % 28), "hot" if i % 3 == 0 else f"k{i % 50}") for i in range(3000)]
    events = spark.createDataFrame(rows, "id long, d date, k string")
    counts = count_by_month(events, F.col("d"), ["k"], calendar, "n")
    counts.write.format("noop").mode("overwrite").save()
    plan = counts._jdf.queryExecution().executedPlan().toString()
    plan = plan[: plan.find("Initial Plan")]
    partial = plan.find("partial_count")
    exchange = plan.rfind("Exchange hashpartitioning")
    join = plan.find("BroadcastHashJoin")
    # The tree string lists parents first: the partial aggregate sits below (after) the exchange,
    # and both sit below the calendar join, which so sees one row per day and key.
    assert 0 <= join < exchange < partial
    assert {r["n"] for r in counts.filter(F.col("k") == "hot").collect()} and counts.agg(F.sum("n")).first()[0] == 3000


def test_window_with_extra_conditions(spark):
    hist = spark.createDataFrame(
        [(1, "03", date(2021, 1, 1), 1), (3, "03", date(2021, 1, 1), 2)], "section int, k string, month_start date, v long"
    )
    w = MonthWindow("k", "03", date(2020, 10, 1), date(2023, 6, 1), where=(("section", 1),))
    assert [r["v"] for r in exclude_windows(hist, [w]).collect()] == [2]
