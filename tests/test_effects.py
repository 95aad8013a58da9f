"""Calendar effects: known values are found again, and days that leave them open give none."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from monthcast.operators.effects import factor_effects
from monthcast.plans.capacity import calendar_effects

YEARS = {2021: 100.0, 2022: 120.0}
WEEKDAYS = [6.0, 1.0, -2.0, -2.0, -1.0, -1.0, -1.0]


def test_known_effects_are_found_again(spark):
    start = date(2021, 1, 1)
    rows = []
    for i in range(730):
        day = start + timedelta(days=i)
        new_year = "01-01" if (day.month, day.day) == (1, 1) else None
        value = YEARS[day.year] + WEEKDAYS[day.weekday()] + (day.month - 6.5) + (30 if new_year else 0)
        rows.append(("a", day.year, day.month, day.isoweekday(), new_year, value))
    rows += [("b", 2021, 5, 1, None, 3.0), ("b", 2021, 6, 2, None, 4.0)]
    days = spark.createDataFrame(rows, "k string, year int, month int, weekday int, date string, value double")
    found = factor_effects(days, ["k"], "value", "year", ["month", "weekday"], ["date"])
    got = {(r["k"], r["factor"], r["level"]): r["effect"] for r in found.collect()}
    expected = {("a", "month", str(m)): m - 6.5 for m in range(1, 13)}
    expected |= {("a", "weekday", str(d + 1)): v for d, v in enumerate(WEEKDAYS)} | {("a", "date", "01-01"): 30.0}
    assert {k: v for k, v in got.items() if k[0] == "a"} == pytest.approx(expected)
    # Two days cannot tell a month from a weekday.
    assert {k: v for k, v in got.items() if k[0] == "b"} == {("b", f, x): None for f, x in (("month", "5"), ("month", "6"), ("weekday", "1"), ("weekday", "2"))}


def test_every_level_has_an_effect(spark, sf001):
    effects = calendar_effects(spark, sf001)
    counts = {(r["department_type"], r["factor"]): r["count"] for r in effects.groupBy("department_type", "factor").count().collect()}
    assert [counts["01", f] for f in ("month", "weekday", "date")] == [12, 7, 10]
    sums = effects.where("department_type = '01' AND factor <> 'date'").groupBy("factor").agg(F.sum("effect")).collect()
    assert [r[1] for r in sums] == pytest.approx([0, 0], abs=1e-8)
