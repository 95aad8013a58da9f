"""Patients across systems: hand-worked cases, plain versions and reference SQL."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from monthcast.plans import complaints, patients
from monthcast.plans.complaints import COMPLAINT_SURGES
from monthcast.plans.patient_sql import BED_CENSUS, EMERGENCY_READMISSIONS, LINKED_ATTENDANCES, PATIENTS_OVER_ANY_PERIOD
from monthcast.sources import Tables

from .conftest import assert_same_rows, data_dir, duck_for


class Given(Tables):
    """Tables that a test builds, with those it leaves out from a folder."""

    def __init__(self, spark, folder, **tables):
        super().__init__(spark, folder)
        self.given = tables

    def read(self, name):
        return self.given.get(name, None) or super().read(name)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_dir(), request.param)
    return path if os.path.isdir(path) else pytest.skip("no such extracts")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (patients.bed_census, BED_CENSUS),
        (patients.linked_attendances, LINKED_ATTENDANCES),
        (patients.emergency_readmissions, EMERGENCY_READMISSIONS),
        (complaints.complaint_surges, COMPLAINT_SURGES),
    ],
)
def test_matches_reference_sql(spark, folder, job, sql):
    actual, expected = job(spark, folder).toPandas(), duck_for(folder).execute(sql).df()
    if "hour" in actual:
        actual["hour"], expected["hour"] = actual["hour"].astype(str), expected["hour"].astype(str)
    assert_same_rows(actual, expected)


def test_hours_in_bed(spark, sf001):
    """A made-up patient in bed over two full hours, one who leaves at once, one who never leaves."""
    stay = {
        "spell_id": 1, "patient_id": 5, "first_episode": "Y", "admission_method": "EM", "patient_class": "1", "start_site": "xq950",
        "local_specialty": "A", "specialty": "S", "length_of_stay": "0", "unit_flag": None,
    }
    times = [("09:59:59.5", "12:00:00"), ("10:00:00", "10:00:00"), ("12:30:00", None)]
    times = [[t and datetime.fromisoformat(f"2024-10-14 {t}") for t in pair] for pair in times]
    rows = [{**stay, "episode_id": i, "admit_ts": a, "discharge_ts": b} for i, (a, b) in enumerate(times)]
    schema = Tables(spark, sf001).inpatient_episodes.schema
    episodes = spark.createDataFrame([tuple(r[f] for f in schema.names) for r in [*rows, rows[0]]], schema)
    mapping = spark.createDataFrame([("A", "300", "x")], "local_specialty string, national_specialty string, description string")
    census = patients.bed_census(spark, Given(spark, sf001, inpatient_episodes=episodes, specialty_map=mapping))
    got = {r["hour"].hour: tuple(r)[1:] for r in census.where("hour >= TIMESTAMP_NTZ'2024-10-14 09:00:00'").collect()}
    assert {h: got[h] for h in range(9, 15)} == {9: (0, 0, 0), 10: (1, 1, 0), 11: (1, 0, 0), 12: (0, 0, 1), 13: (1, 1, 0), 14: (1, 0, 0)}


def test_attendances_in_both_systems(spark, folder, out_dir):
    got = {tuple(r) for r in patients.events_in_both_systems(spark, folder, output_dir=out_dir).collect()}
    t = Tables(spark, folder)
    known = "patient_id <> 999999999 AND arrival_ts IS NOT NULL"
    current = {r[0]: r for r in t.ed_attendances.where(known).select("attendance_id", "patient_id", "arrival_ts").collect()}
    legacy = t.ed_legacy_attendances.where(known + " AND campus = 'MH'")
    legacy = {r[0]: r for r in legacy.select("legacy_id", "patient_id", "arrival_ts", "arrival_year_month").collect()}
    by_patient: dict[int, list] = {}
    for row in legacy.values():
        by_patient.setdefault(row[1], []).append(row)
    pairs = [
        (abs(c[2] - row[2]), c[0], row[0])
        for c in current.values()
        for row in by_patient.get(c[1], [])
        if abs(c[2] - row[2]) <= timedelta(hours=6)
    ]
    counts, taken = Counter(), set()
    for _, a, b in sorted(pairs):
        if not {("a", a), ("b", b)} & taken:
            taken |= {("a", a), ("b", b)}
            month = current[a][2].date().replace(day=1)
            counts[month, "in_both"] += 1
            counts[month, "double"] += "201101" <= (legacy[b][3] or "") <= "201711"
    for name, rows in (("current", current), ("legacy", legacy)):
        for row in rows.values():
            counts[row[2].date().replace(day=1), name] += 1
    months = {m for m, _ in counts if date(2017, 11, 1) <= m <= date(2022, 6, 1)}
    assert got == {(m, *(counts[m, c] for c in ("current", "legacy", "in_both", "double"))) for m in months}
    assert pairs


def test_each_attendance_matches_once(spark):
    """The closest pair takes both its sides, so the next one is left with what is free."""
    pairs = spark.createDataFrame([(1, 10, 5), (1, 11, 3), (2, 11, 4), (2, 12, 6), (3, 12, 7), (3, 10, 5)], "a long, b long, apart long")
    got = {tuple(r) for r in patients.match_closest(pairs, "a", "b", ["apart", "a", "b"]).collect()}
    assert got == {(1, 11, 3), (3, 10, 5), (2, 12, 6)}
    assert patients.match_closest(pairs.limit(0), "a", "b", ["apart"]).collect() == []


def test_patients_over_any_period(spark, folder, out_dir):
    got = {tuple(r)[:3]: r["patients"] for r in patients.patients_over_any_period(spark, folder, output_dir=out_dir).collect()}
    exact = {tuple(r)[:3]: r[3] for r in duck_for(folder).execute(PATIENTS_OVER_ANY_PERIOD).fetchall()}
    assert set(got) == set(exact) and len(got) % 3486 == 0
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_readmissions_within_thirty_days(spark, sf001):
    """Made-up stays: back after exactly 30 days, a second too late, at the very moment of discharge, and one that ends before it begins."""
    stay = {
        "spell_id": 1, "first_episode": "Y", "admission_method": "EM", "patient_class": "1", "start_site": "xq950",
        "local_specialty": "A", "length_of_stay": "1", "unit_flag": None,
    }
    given = [
        (1, "in time", "2024-01-01 10:00:00", "2024-01-02 10:00:00"), (1, "later", "2024-02-01 10:00:00", None),
        (2, "too late", "2024-01-01 10:00:00", "2024-01-02 10:00:00"), (2, "later", "2024-02-01 10:00:01", None),
        (3, "moved", "2024-01-01 10:00:00", "2024-01-02 10:00:00"), (3, "later", "2024-01-02 10:00:00", None),
        (4, "backwards", "2024-01-03 10:00:00", "2024-01-02 10:00:00"),
        (999999999, "unknown", "2024-01-01 10:00:00", "2024-01-02 10:00:00"),
        (5, "not followed", "2024-08-31 10:00:00", "2024-09-01 00:00:00"),
    ]
    rows = [
        stay | {"episode_id": i, "patient_id": p, "specialty": s, "admit_ts": datetime.fromisoformat(a), "discharge_ts": d and datetime.fromisoformat(d)}
        for i, (p, s, a, d) in enumerate(given)
    ]
    schema = Tables(spark, sf001).inpatient_episodes.schema
    episodes = spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows + rows[:1]], schema)
    mapping = spark.createDataFrame([("A", "100", "")], "local_specialty string, national_specialty string, description string")
    got = patients.emergency_readmissions(spark, Given(spark, sf001, inpatient_episodes=episodes, specialty_map=mapping)).collect()
    assert {tuple(r)[1:] for r in got} == {("in time", 1, 1, 1.0), ("too late", 1, 0, 0.0), ("moved", 1, 0, 0.0), ("backwards", 1, 0, 0.0)}


def test_a_surge_stands_out_once(spark, sf001):
    """Made-up complaints: a word typed in three ways comes up 5, then 6 times; a steady one never stands out."""
    monday, schema = date(2023, 5, 1), Tables(spark, sf001).ed_attendances.schema
    typed = [(monday + timedelta(weeks=w), f"cough {w}") for w in range(-12, 2) for _ in range(9)]
    typed += [(monday, text) for text in ("R\u00caVE", "re\u0302ve, r\u00eave", "2r\u00eave3", "r\u00eave", "R\u00eave")]
    typed += [(monday + timedelta(days=13), "r\u00eave")] * 6 + [(None, "r\u00eave"), (monday, None)]
    rows = [{"attendance_id": i, "patient_id": 1, "arrival_date": d, "presenting_complaint": c, "recorded_ts": datetime(2024, 1, 1)} for i, (d, c) in enumerate(typed)]
    events = spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows + rows[-8:]], schema)
    got = {tuple(r) for r in complaints.complaint_surges(spark, Given(spark, sf001, ed_attendances=events)).collect()}
    second = monday + timedelta(weeks=1)
    first_cough = monday - timedelta(weeks=12)
    assert {r for r in got if r[0] != "cough"} == {("r\u00eave", monday, 5, 0.0), ("r\u00eave", second, 6, 0.625)}
    assert ("cough", first_cough, 9, 0.0) in got and ("cough", monday, 9, 9.0) not in got
