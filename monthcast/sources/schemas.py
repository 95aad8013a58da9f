"""Declared schemas of the source extracts.

Reading with a declared schema means a column that changes type upstream
fails loudly at the scan instead of silently changing every count.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DATE_DIM = _schema(
    ("calendar_date", _D),
    ("month_start", _D),
    ("year_month", _S),
    ("financial_year", _S),
    ("day_of_week", T.IntegerType()),
)

ED_ATTENDANCES = _schema(
    ("attendance_id", _L),
    ("patient_id", _L),
    ("arrival_date", _D),
    ("arrival_ts", _TS),
    ("department_type", _S),
    ("ambulance_arrival_ts", _TS),
    ("triage_category", _S),
    ("presenting_complaint", _S),
    ("recorded_ts", _TS),
)

ED_LEGACY_ATTENDANCES = _schema(
    ("legacy_id", _L),
    ("patient_id", _L),
    ("arrival_ts", _TS),
    ("arrival_year_month", _S),
    ("campus", _S),
    ("arrival_mode", _S),
    ("departure_ts", _TS),
)

UTC_ATTENDANCES = _schema(
    ("attendance_id", _L),
    ("patient_id", _L),
    ("arrival_date", _D),
    ("department_type", _S),
    ("site_code", _S),
)

MIU_ATTENDANCES = UTC_ATTENDANCES

MIU_LEGACY_ATTENDANCES = _schema(
    ("record_id", _L),
    ("patient_id", _L),
    ("arrival_date", _D),
    ("site_code", _S),
)

INPATIENT_EPISODES = _schema(
    ("episode_id", _L),
    ("spell_id", _L),
    ("patient_id", _L),
    ("admit_ts", _TS),
    ("discharge_ts", _TS),
    ("first_episode", _S),
    ("admission_method", _S),
    ("patient_class", _S),
    ("start_site", _S),
    ("local_specialty", _S),
    ("specialty", _S),
    ("length_of_stay", _S),
    ("unit_flag", _S),
)

SPECIALTY_MAP = _schema(
    ("local_specialty", _S),
    ("national_specialty", _S),
    ("description", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "date_dim": DATE_DIM,
    "ed_attendances": ED_ATTENDANCES,
    "ed_legacy_attendances": ED_LEGACY_ATTENDANCES,
    "utc_attendances": UTC_ATTENDANCES,
    "miu_attendances": MIU_ATTENDANCES,
    "miu_legacy_attendances": MIU_LEGACY_ATTENDANCES,
    "inpatient_episodes": INPATIENT_EPISODES,
    "specialty_map": SPECIALTY_MAP,
}

# The six event tables and the column or expression that dates each event.
