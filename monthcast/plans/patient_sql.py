"""Reference SQL (DuckDB dialect) for what patients do across systems, over the source tables as views."""

from monthcast.plans.sql import COHORT_CTE

#: Patients in bed at every full hour, counted hour by hour.
BED_CENSUS = f"""
WITH {COHORT_CTE},
stays AS (
    SELECT DISTINCT e.episode_id, e.admit_ts, e.discharge_ts
    FROM inpatient_episodes e JOIN cohort c ON c.episode_id = e.episode_id
    WHERE e.discharge_ts IS NULL OR e.discharge_ts > e.admit_ts
),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2013-04-01', TIMESTAMP '2024-10-14 23:00:00', INTERVAL 1 HOUR)) AS hour),
present AS (
    SELECT h.hour, count(*) AS n FROM hours h JOIN stays s
    ON s.admit_ts <= h.hour AND coalesce(s.discharge_ts, TIMESTAMP '9999-01-01') > h.hour GROUP BY h.hour
),
arrived AS (SELECT h.hour, count(*) AS n FROM hours h JOIN stays s ON s.admit_ts > h.hour - INTERVAL 1 HOUR AND s.admit_ts <= h.hour GROUP BY h.hour),
departed AS (SELECT h.hour, count(*) AS n FROM hours h JOIN stays s ON s.discharge_ts > h.hour - INTERVAL 1 HOUR AND s.discharge_ts <= h.hour GROUP BY h.hour)
SELECT h.hour, coalesce(p.n, 0) AS in_bed, coalesce(a.n, 0) AS admitted, coalesce(d.n, 0) AS discharged
FROM hours h LEFT JOIN present p ON p.hour = h.hour LEFT JOIN arrived a ON a.hour = h.hour LEFT JOIN departed d ON d.hour = h.hour
"""

#: Runs of attendances of one patient with gaps of at most three days.
LINKED_ATTENDANCES = """
WITH visits AS (
    SELECT DISTINCT 1 AS main_ed, 'ed' AS source, attendance_id, patient_id, arrival_date FROM ed_attendances
    UNION ALL SELECT DISTINCT 0, 'utc', attendance_id, patient_id, arrival_date FROM utc_attendances
    UNION ALL SELECT DISTINCT 0, 'miu', attendance_id, patient_id, arrival_date FROM miu_attendances
),
known AS (
    SELECT v.*, lag(v.arrival_date) OVER w AS previous, row_number() OVER w AS place
    FROM visits v JOIN date_dim c ON c.calendar_date = v.arrival_date
    WHERE v.patient_id <> 999999999 AND v.arrival_date <= DATE '2024-10-14'
    WINDOW w AS (PARTITION BY v.patient_id ORDER BY v.arrival_date, v.source, v.attendance_id)
),
runs AS (
    SELECT *, sum(CASE WHEN previous IS NULL OR arrival_date - previous > 3 THEN 1 ELSE 0 END) OVER (PARTITION BY patient_id ORDER BY place) AS run
    FROM known
)
SELECT patient_id, min(arrival_date) AS from_date, max(arrival_date) AS to_date, count(*) AS attendances, CAST(sum(main_ed) AS BIGINT) AS main_ed
FROM runs GROUP BY patient_id, run HAVING count(*) > 1
"""

#: Discharges per month and specialty, and those followed by another admission within 30 days.
EMERGENCY_READMISSIONS = f"""
WITH {COHORT_CTE},
stays AS (
    SELECT DISTINCT e.episode_id, e.patient_id, e.specialty, e.admit_ts, e.discharge_ts
    FROM inpatient_episodes e JOIN cohort c ON c.episode_id = e.episode_id
    WHERE e.patient_id <> 999999999
),
followed AS (
    SELECT d.month_start, s.specialty, s.episode_id, EXISTS (
        SELECT 1 FROM stays n WHERE n.patient_id = s.patient_id AND n.episode_id <> s.episode_id
        AND n.admit_ts > s.discharge_ts AND n.admit_ts <= s.discharge_ts + INTERVAL 720 HOUR) AS back
    FROM stays s JOIN date_dim d ON d.calendar_date = CAST(s.discharge_ts AS DATE)
    WHERE d.month_start < DATE '2024-09-01'
)
SELECT month_start, specialty, count(*) AS discharges, count(*) FILTER (back) AS readmitted, count(*) FILTER (back) / count(*) AS share
FROM followed GROUP BY month_start, specialty
"""

#: The exact number of different patients in every span of months.
PATIENTS_OVER_ANY_PERIOD = """
WITH seen AS (
    SELECT DISTINCT e.department_type, c.month_start, e.patient_id
    FROM ed_attendances e JOIN date_dim c ON c.calendar_date = e.arrival_date
    WHERE e.department_type IS NOT NULL AND e.patient_id <> 999999999
      AND c.month_start BETWEEN DATE '2017-11-01' AND DATE '2024-09-01'
),
months AS (SELECT DISTINCT month_start AS m FROM date_dim WHERE month_start BETWEEN DATE '2017-11-01' AND DATE '2024-09-01'),
spans AS (
    SELECT t.department_type, a.m AS from_month, b.m AS to_month
    FROM (SELECT DISTINCT department_type FROM seen) t, months a, months b WHERE a.m <= b.m
)
SELECT s.department_type, s.from_month, s.to_month, count(DISTINCT p.patient_id) AS patients
FROM spans s LEFT JOIN seen p ON p.department_type = s.department_type AND p.month_start BETWEEN s.from_month AND s.to_month
GROUP BY ALL
"""
