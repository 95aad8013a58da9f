"""Reference SQL for the forecasting queries (DuckDB dialect).

Each constant states in plain SQL, over the source tables registered as
views under their own names, what one query returns. The tests run the
Spark query and its reference SQL on the same tables and compare them.
Shared steps (counting, cleaning, the forecast rule) are written once as
common table expressions and composed into each statement.
"""

from __future__ import annotations

# Non-acute national specialty codes that the admissions cohort excludes.
_EXCLUDED_SPECIALTIES = (
    "'199','223','290','291','331','344','345','346','360','424','499','501','560',"
    "'650','651','652','653','654','655','656','657','658','659','660','661','662',"
    "'700','710','711','712','713','715','720','721','722','723','724','725','726',"
    "'727','840','920'"
)

# ------------------------------------------------------------------ raw monthly counts

ED_COUNTS_CTE = """
ed_counts AS (
    SELECT 'current' AS source, c.month_start, e.department_type, count(*) AS attendances
    FROM ed_attendances e LEFT JOIN date_dim c ON c.calendar_date = e.arrival_date
    GROUP BY c.month_start, e.department_type
    UNION ALL
    SELECT 'legacy' AS source, c.month_start, '01' AS department_type, count(*) AS attendances
    FROM ed_legacy_attendances l LEFT JOIN date_dim c ON c.calendar_date = CAST(l.arrival_ts AS DATE)
    WHERE l.arrival_year_month BETWEEN '201101' AND '201711' AND l.campus = 'MH'
    GROUP BY c.month_start
)"""

SATELLITE_COUNTS_CTE = """
sat_counts AS (
    SELECT 'utc' AS source, c.month_start, u.department_type, 'Northquay UTC' AS site, count(*) AS attendances
    FROM utc_attendances u LEFT JOIN date_dim c ON c.calendar_date = u.arrival_date
    GROUP BY c.month_start, u.department_type
    UNION ALL
    SELECT 'miu' AS source, c.month_start, m.department_type,
           CASE m.site_code WHEN 'XQ935' THEN 'Eastmoor MIU' WHEN 'XQ922' THEN 'Westcombe MIU' END AS site,
           count(*) AS attendances
    FROM miu_attendances m LEFT JOIN date_dim c ON c.calendar_date = m.arrival_date
    GROUP BY 2, 3, 4
    UNION ALL
    SELECT 'miu_legacy' AS source, c.month_start, '03' AS department_type,
           CASE l.site_code WHEN 'XQ935' THEN 'Eastmoor MIU' WHEN 'XQ922' THEN 'Westcombe MIU'
                            WHEN 'XQ906' THEN 'Northquay UTC' END AS site,
           count(*) AS attendances
    FROM miu_legacy_attendances l LEFT JOIN date_dim c ON c.calendar_date = l.arrival_date
    WHERE l.arrival_date >= DATE '2011-01-01'
    GROUP BY 2, 4
)"""

AMBULANCE_COUNTS_CTE = """
amb_counts AS (
    SELECT 'current' AS source, c.month_start, count(*) AS arrivals
    FROM ed_attendances e LEFT JOIN date_dim c ON c.calendar_date = e.arrival_date
    WHERE e.ambulance_arrival_ts > TIMESTAMP '2022-06-01 23:59:59'
    GROUP BY c.month_start
    UNION ALL
    SELECT 'legacy' AS source, c.month_start, count(*) AS arrivals
    FROM ed_legacy_attendances l LEFT JOIN date_dim c ON c.calendar_date = CAST(l.arrival_ts AS DATE)
    WHERE l.arrival_year_month BETWEEN '201101' AND '202206' AND l.campus = 'MH' AND l.arrival_mode = '1'
    GROUP BY c.month_start
)"""

COHORT_CTE = f"""
cohort AS (
    SELECT e.episode_id, c.month_start, e.specialty, s.national_specialty,
           CASE WHEN e.length_of_stay = '0' THEN '0 Day LoS' ELSE '1+ Day LoS' END AS stay_band
    FROM inpatient_episodes e
    LEFT JOIN specialty_map s ON s.local_specialty = e.local_specialty
    LEFT JOIN date_dim c ON c.calendar_date = CAST(e.admit_ts AS DATE)
    WHERE e.first_episode = 'Y'
      AND e.admit_ts > TIMESTAMP '2013-03-31 23:59:59'
      AND e.admission_method <> 'EL'
      AND (e.patient_class = '1' OR e.discharge_ts IS NULL)
      AND e.start_site = 'xq950'
      AND s.national_specialty NOT IN ({_EXCLUDED_SPECIALTIES})
      AND (e.unit_flag NOT IN ('L', 'O') OR e.unit_flag IS NULL)
),
adm_counts AS (
    SELECT month_start, specialty, stay_band, count(*) AS admissions
    FROM cohort GROUP BY month_start, specialty, stay_band
)"""

# ------------------------------------------------------------------ clean histories

_KEEP_MONTH = "month_start IS NOT NULL AND month_start < DATE '2024-10-01' AND year(month_start) <> 2020"

ED_HISTORY_CTE = f"""
ed_hist AS (
    SELECT department_type, 'Main ED' AS site, month_start, CAST(month(month_start) AS INTEGER) AS moy,
           CAST(sum(attendances) AS BIGINT) AS attendances
    FROM ed_counts
    WHERE {_KEEP_MONTH} AND department_type IS NOT NULL
    GROUP BY department_type, month_start
    HAVING NOT (department_type = '03' AND month_start BETWEEN DATE '2020-10-01' AND DATE '2023-06-01')
)"""

SATELLITE_HISTORY_CTE = f"""
sat_hist AS (
    SELECT department_type, site, month_start, CAST(month(month_start) AS INTEGER) AS moy,
           CAST(sum(attendances) AS BIGINT) AS attendances
    FROM sat_counts
    WHERE {_KEEP_MONTH} AND department_type IS NOT NULL AND site IS NOT NULL
    GROUP BY department_type, site, month_start
    HAVING NOT (site = 'Westcombe MIU' AND month_start BETWEEN DATE '2019-08-01' AND DATE '2020-02-01')
)"""

AMBULANCE_HISTORY_CTE = f"""
amb_hist AS (
    SELECT 'Ambulance' AS series, month_start, CAST(month(month_start) AS INTEGER) AS moy,
           CAST(sum(arrivals) AS BIGINT) AS attendances
    FROM amb_counts
    WHERE {_KEEP_MONTH}
    GROUP BY month_start
)"""

ADMISSIONS_HISTORY_CTE = f"""
adm_hist AS (
    SELECT specialty, stay_band, month_start, CAST(month(month_start) AS INTEGER) AS moy,
           CAST(sum(admissions) AS BIGINT) AS attendances
    FROM adm_counts
    WHERE {_KEEP_MONTH} AND specialty IS NOT NULL AND stay_band IS NOT NULL
      AND NOT (stay_band = '1+ Day LoS' AND month_start = DATE '2024-09-01')
    GROUP BY specialty, stay_band, month_start
)"""

ALL_HISTORIES = ",".join(
    [
        ED_COUNTS_CTE,
        SATELLITE_COUNTS_CTE,
        AMBULANCE_COUNTS_CTE,
        COHORT_CTE,
        ED_HISTORY_CTE,
        SATELLITE_HISTORY_CTE,
        AMBULANCE_HISTORY_CTE,
        ADMISSIONS_HISTORY_CTE,
    ]
)

SECTIONED_HISTORY_CTE = """
sh AS (
    SELECT 1 AS section, department_type || ' ' || site AS series, department_type || ' ' || site AS segment,
           month_start, moy, attendances FROM ed_hist
    UNION ALL
    SELECT 2, department_type || ' ' || site, department_type || ' ' || site, month_start, moy, attendances FROM sat_hist
    UNION ALL
    SELECT 3, series, series, month_start, moy, attendances FROM amb_hist
    UNION ALL
    SELECT 4, specialty || ' ' || stay_band, stay_band, month_start, moy, attendances FROM adm_hist
)"""

_SECTION_ANCHOR = (
    "CASE WHEN section = 4 AND segment = '1+ Day LoS' THEN DATE '2024-08-01' ELSE DATE '2024-09-01' END"
)


def _forecast_ctes(
    hist: str,
    keys: list[str],
    growth: list[str],
    anchor: str,
    start: str = "2025-04-01",
    end: str = "2031-03-01",
    base_year: int = 2024,
    chain: bool = True,
    prefix: str = "f",
) -> str:
    """CTEs ``{prefix}_base`` (keys, segment, month_start, method, base) and ``{prefix}_fc`` (+ growth, forecast).

    The chained base is written as the closed form through a self-join on
    the anchor month's mean, an independent statement of the forecast rule.
    """
    k = ", ".join(keys)
    g = ", ".join(growth)
    seg_cols = [c for c in growth if c not in keys]
    seg_sel = "".join(f", {c}" for c in seg_cols)
    on_k = " AND ".join(f"p.{c} = x.{c}" for c in keys)
    on_pa = " AND ".join(f"pa.{c} = p.{c}" for c in keys)
    on_g = " AND ".join(f"b.{c} = gr.{c}" for c in growth)
    chain_cond = "a.anchor_value IS NOT NULL AND n.months_of_year = 12" if chain else "FALSE"
    return f"""
{prefix}_series AS (SELECT DISTINCT {k}{seg_sel} FROM {hist}),
{prefix}_prof AS (SELECT {k}, moy, avg(attendances) AS seasonal_mean FROM {hist} GROUP BY {k}, moy),
{prefix}_nmoy AS (SELECT {k}, count(*) AS months_of_year FROM {prefix}_prof GROUP BY {k}),
{prefix}_anch AS (
    SELECT {k}, attendances AS anchor_value, moy AS anchor_moy FROM {hist} WHERE month_start = {anchor}
),
{prefix}_annual AS (
    SELECT {g}, year(month_start) AS year, CAST(sum(attendances) AS DOUBLE) / count(*) * 12 AS annualised
    FROM {hist} GROUP BY {g}, year(month_start)
),
{prefix}_yoy AS (
    SELECT {g}, annualised / lag(annualised) OVER (PARTITION BY {g} ORDER BY year) AS ratio FROM {prefix}_annual
),
{prefix}_growth AS (SELECT {g}, avg(ratio) AS growth FROM {prefix}_yoy GROUP BY {g}),
{prefix}_months AS (
    SELECT CAST(d AS DATE) AS month_start
    FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 MONTH) t(d)
),
{prefix}_base AS (
    SELECT x.*, m.month_start,
           CASE WHEN {chain_cond} THEN 'chain' ELSE 'mean' END AS method,
           CASE WHEN {chain_cond} THEN a.anchor_value * p.seasonal_mean / pa.seasonal_mean
                ELSE p.seasonal_mean END AS base
    FROM {prefix}_series x
    JOIN {prefix}_prof p ON {on_k}
    JOIN {prefix}_nmoy n ON {" AND ".join(f"n.{c} = x.{c}" for c in keys)}
    LEFT JOIN {prefix}_anch a ON {" AND ".join(f"a.{c} = x.{c}" for c in keys)}
    LEFT JOIN {prefix}_prof pa ON {on_pa} AND pa.moy = a.anchor_moy
    JOIN {prefix}_months m ON CAST(month(m.month_start) AS INTEGER) = p.moy
),
{prefix}_fc AS (
    SELECT b.*, gr.growth,
           CAST(trunc(round(b.base * pow(gr.growth, year(b.month_start) - {base_year}), 6)) AS BIGINT) AS forecast
    FROM {prefix}_base b LEFT JOIN {prefix}_growth gr ON {on_g}
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


# ------------------------------------------------------------------ queries

ED_MONTHLY_COUNTS = _with(ED_COUNTS_CTE) + "SELECT source, month_start, department_type, attendances FROM ed_counts"

SATELLITE_MONTHLY_COUNTS = (
    _with(SATELLITE_COUNTS_CTE) + "SELECT source, month_start, department_type, site, attendances FROM sat_counts"
)

AMBULANCE_MONTHLY_COUNTS = _with(AMBULANCE_COUNTS_CTE) + "SELECT source, month_start, arrivals FROM amb_counts"

ADMISSIONS_COHORT = _with(COHORT_CTE) + (
    "SELECT episode_id, month_start, specialty, national_specialty, stay_band FROM cohort"
)

ADMISSIONS_MONTHLY_COUNTS = _with(COHORT_CTE) + "SELECT month_start, specialty, stay_band, admissions FROM adm_counts"

ED_HISTORY = _with(ED_COUNTS_CTE, ED_HISTORY_CTE) + "SELECT * FROM ed_hist"
SATELLITE_HISTORY = _with(SATELLITE_COUNTS_CTE, SATELLITE_HISTORY_CTE) + "SELECT * FROM sat_hist"
AMBULANCE_HISTORY = _with(AMBULANCE_COUNTS_CTE, AMBULANCE_HISTORY_CTE) + "SELECT * FROM amb_hist"
ADMISSIONS_HISTORY = _with(COHORT_CTE, ADMISSIONS_HISTORY_CTE) + "SELECT * FROM adm_hist"

ADMISSIONS_BAND_HISTORY = _with(COHORT_CTE, ADMISSIONS_HISTORY_CTE) + """
SELECT stay_band, month_start, CAST(month(month_start) AS INTEGER) AS moy, CAST(sum(attendances) AS BIGINT) AS attendances
FROM adm_hist GROUP BY stay_band, month_start"""

ED_TYPE_FORECAST = _with(
    ED_COUNTS_CTE, ED_HISTORY_CTE, _forecast_ctes("ed_hist", ["department_type", "site"], ["department_type", "site"], "DATE '2024-09-01'")
) + "SELECT department_type, site, month_start, forecast FROM f_fc"

SATELLITE_SITE_FORECAST = _with(
    SATELLITE_COUNTS_CTE,
    SATELLITE_HISTORY_CTE,
    _forecast_ctes("sat_hist", ["department_type", "site"], ["department_type", "site"], "DATE '2024-09-01'"),
) + "SELECT department_type, site, month_start, forecast FROM f_fc"

AMBULANCE_ARRIVALS_FORECAST = _with(
    AMBULANCE_COUNTS_CTE, AMBULANCE_HISTORY_CTE, _forecast_ctes("amb_hist", ["series"], ["series"], "DATE '2024-09-01'")
) + "SELECT series, month_start, forecast FROM f_fc"

_ADMISSIONS_ANCHOR = "CASE WHEN stay_band = '1+ Day LoS' THEN DATE '2024-08-01' ELSE DATE '2024-09-01' END"

ADMISSIONS_FORECAST = _with(
    COHORT_CTE,
    ADMISSIONS_HISTORY_CTE,
    _forecast_ctes("adm_hist", ["specialty", "stay_band"], ["stay_band"], _ADMISSIONS_ANCHOR),
) + "SELECT specialty, stay_band, month_start, forecast FROM f_fc"

ADMISSIONS_FORECAST_OWN_GROWTH = _with(
    COHORT_CTE,
    ADMISSIONS_HISTORY_CTE,
    _forecast_ctes("adm_hist", ["specialty", "stay_band"], ["specialty", "stay_band"], _ADMISSIONS_ANCHOR),
) + "SELECT specialty, stay_band, month_start, forecast FROM f_fc"

ADMISSIONS_BAND_FORECAST = _with(
    COHORT_CTE,
    ADMISSIONS_HISTORY_CTE,
    _forecast_ctes("adm_hist", ["specialty", "stay_band"], ["stay_band"], _ADMISSIONS_ANCHOR),
) + "SELECT stay_band, month_start, CAST(sum(forecast) AS BIGINT) AS forecast FROM f_fc GROUP BY stay_band, month_start"

_SECTIONED = _with(ALL_HISTORIES, SECTIONED_HISTORY_CTE)

SERIES_CATALOGUE = _SECTIONED + """
SELECT section, series, min(month_start) AS first_month, max(month_start) AS last_month,
       count(*) AS months, CAST(sum(attendances) AS BIGINT) AS total
FROM sh GROUP BY section, series"""

SERIES_COVERAGE = _SECTIONED + """
SELECT section, series, CAST(count(DISTINCT moy) AS INTEGER) AS months_of_year, count(DISTINCT moy) = 12 AS full
FROM sh GROUP BY section, series"""

SERIES_ANCHOR = _SECTIONED + f"""
SELECT section, series, month_start AS anchor_month, attendances AS anchor_value
FROM sh WHERE month_start = {_SECTION_ANCHOR}"""

QUIET_SERIES = _SECTIONED + f""",
latest AS (SELECT section, series, {_SECTION_ANCHOR} AS anchor, max(month_start) AS last_month FROM sh GROUP BY ALL)
SELECT l.section, l.series, l.last_month, CAST(l.last_month + INTERVAL 1 MONTH AS DATE) AS quiet_from,
       CAST(date_diff('month', l.last_month, l.anchor) AS INTEGER) AS months, CAST(sum(sh.attendances) AS BIGINT) AS last_year
FROM latest l JOIN sh ON sh.section = l.section AND sh.series = l.series AND sh.month_start > l.last_month - INTERVAL 12 MONTH
WHERE l.last_month < l.anchor GROUP BY ALL"""

SEASONAL_PROFILE = _SECTIONED + """,
prof AS (SELECT section, series, moy, avg(attendances) AS seasonal_mean FROM sh GROUP BY section, series, moy)
SELECT p.section, p.series, p.moy, p.seasonal_mean,
       p.seasonal_mean / coalesce(
           (SELECT q.seasonal_mean FROM prof q WHERE q.section = p.section AND q.series = p.series AND q.moy < p.moy
            ORDER BY q.moy DESC LIMIT 1),
           (SELECT q.seasonal_mean FROM prof q WHERE q.section = p.section AND q.series = p.series
            ORDER BY q.moy DESC LIMIT 1)) AS ratio
FROM prof p"""

ANNUALISED_TOTALS = _SECTIONED + """
SELECT section, segment, CAST(year(month_start) AS INTEGER) AS year, count(*) AS rows,
       CAST(sum(attendances) AS BIGINT) AS total, CAST(sum(attendances) AS DOUBLE) / count(*) * 12 AS annualised
FROM sh GROUP BY section, segment, year(month_start)"""

_ANNUAL = """,
annual AS (
    SELECT section, segment, CAST(year(month_start) AS INTEGER) AS year,
           CAST(sum(attendances) AS DOUBLE) / count(*) * 12 AS annualised
    FROM sh GROUP BY section, segment, year(month_start)
),
yoy AS (
    SELECT section, segment, year,
           lag(year) OVER (PARTITION BY section, segment ORDER BY year) AS previous_year,
           annualised / lag(annualised) OVER (PARTITION BY section, segment ORDER BY year) AS ratio
    FROM annual
)
"""

YOY_GROWTH = _SECTIONED + _ANNUAL + "SELECT * FROM yoy WHERE previous_year IS NOT NULL"

MEAN_GROWTH = _SECTIONED + _ANNUAL + """
SELECT section, segment, CAST(count(*) AS INTEGER) AS years, avg(ratio) AS growth FROM yoy GROUP BY section, segment"""

_SECTIONED_FORECAST = _with(
    ALL_HISTORIES,
    SECTIONED_HISTORY_CTE,
    _forecast_ctes("sh", ["section", "series"], ["section", "segment"], _SECTION_ANCHOR),
)

HORIZON_BASE = _SECTIONED_FORECAST + "SELECT section, series, month_start, method, base FROM f_base"

FORECAST_DIAGNOSTICS = _SECTIONED_FORECAST + """
SELECT x.section, x.series, a.section IS NOT NULL AS has_anchor, CAST(n.months_of_year AS INTEGER) AS months_of_year,
       CASE WHEN a.section IS NOT NULL AND n.months_of_year = 12 THEN 'chain' ELSE 'mean' END AS method,
       gr.growth,
       (SELECT count(*) FROM f_fc f WHERE f.section = x.section AND f.series = x.series) AS forecast_rows,
       (SELECT count(*) FROM f_fc f WHERE f.section = x.section AND f.series = x.series AND f.forecast IS NULL)
           AS null_forecasts
FROM f_series x
JOIN f_nmoy n ON n.section = x.section AND n.series = x.series
LEFT JOIN f_anch a ON a.section = x.section AND a.series = x.series
LEFT JOIN f_growth gr ON gr.section = x.section AND gr.segment = x.segment"""

MEAN_BASE_FORECAST = _with(
    ALL_HISTORIES,
    SECTIONED_HISTORY_CTE,
    _forecast_ctes("sh", ["section", "series"], ["section", "segment"], _SECTION_ANCHOR, chain=False),
) + "SELECT section, series, month_start, forecast FROM f_fc"

COMBINED_LONG_FORECAST = _SECTIONED_FORECAST + "SELECT section, series, month_start, forecast FROM f_fc"

COMBINED_UPLIFTS = _SECTIONED_FORECAST + """
SELECT DISTINCT x.section, x.segment, CAST(y.year AS INTEGER) AS year, g.growth, pow(g.growth, y.year - 2024) AS uplift
FROM f_series x JOIN f_growth g ON g.section = x.section AND g.segment = x.segment
CROSS JOIN (SELECT range AS year FROM range(2025, 2032)) y"""

CALENDAR_UNMATCHED_EVENTS = """
WITH ev AS (
    SELECT 'ed_attendances' AS table_name, arrival_date AS d FROM ed_attendances
    UNION ALL SELECT 'ed_legacy_attendances', CAST(arrival_ts AS DATE) FROM ed_legacy_attendances
    UNION ALL SELECT 'utc_attendances', arrival_date FROM utc_attendances
    UNION ALL SELECT 'miu_attendances', arrival_date FROM miu_attendances
    UNION ALL SELECT 'miu_legacy_attendances', arrival_date FROM miu_legacy_attendances
    UNION ALL SELECT 'inpatient_episodes', CAST(admit_ts AS DATE) FROM inpatient_episodes
)
SELECT table_name, count(*) AS rows, count(*) FILTER (WHERE d IS NULL) AS null_date,
       count(*) FILTER (WHERE d IS NOT NULL AND d NOT IN (SELECT calendar_date FROM date_dim)) AS unmatched
FROM ev GROUP BY table_name"""

ROWS_AFTER_CUTOFF = """
WITH ev AS (
    SELECT 'ed_attendances' AS table_name, arrival_date AS d FROM ed_attendances
    UNION ALL SELECT 'ed_legacy_attendances', CAST(arrival_ts AS DATE) FROM ed_legacy_attendances
    UNION ALL SELECT 'utc_attendances', arrival_date FROM utc_attendances
    UNION ALL SELECT 'miu_attendances', arrival_date FROM miu_attendances
    UNION ALL SELECT 'miu_legacy_attendances', arrival_date FROM miu_legacy_attendances
    UNION ALL SELECT 'inpatient_episodes', CAST(admit_ts AS DATE) FROM inpatient_episodes
)
SELECT table_name,
       count(*) FILTER (WHERE d >= DATE '2024-10-01' AND d < DATE '2024-11-01') AS current_month,
       count(*) FILTER (WHERE d >= DATE '2024-11-01') AS later
FROM ev GROUP BY table_name"""

DUPLICATE_EVENT_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated"
    for t in (
        "ed_attendances",
        "ed_legacy_attendances",
        "utc_attendances",
        "miu_attendances",
        "miu_legacy_attendances",
        "inpatient_episodes",
    )
)

UNMAPPED_SITE_CODES = """
SELECT 'miu' AS source, site_code, count(*) AS rows FROM miu_attendances
WHERE site_code IS NULL OR site_code NOT IN ('XQ935', 'XQ922') GROUP BY site_code
UNION ALL
SELECT 'miu_legacy', site_code, count(*) FROM miu_legacy_attendances
WHERE arrival_date >= DATE '2011-01-01' AND (site_code IS NULL OR site_code NOT IN ('XQ935', 'XQ922', 'XQ906'))
GROUP BY site_code"""

UNMAPPED_SPECIALTIES = """
SELECT e.local_specialty, CASE WHEN s.local_specialty IS NULL THEN 'no_map' ELSE 'null_national' END AS reason,
       count(*) AS rows
FROM inpatient_episodes e LEFT JOIN specialty_map s ON s.local_specialty = e.local_specialty
WHERE s.national_specialty IS NULL
GROUP BY e.local_specialty, s.local_specialty"""

SPECIALTY_NAME_VARIANTS = """
WITH names AS (
    SELECT specialty, lower(rtrim(specialty)) AS folded, count(*) AS rows
    FROM inpatient_episodes WHERE specialty IS NOT NULL GROUP BY specialty
)
SELECT folded, specialty, rows FROM names
WHERE folded IN (SELECT folded FROM names GROUP BY folded HAVING count(*) > 1)"""

LEGACY_MONTH_TEXT_MISMATCH = """
SELECT arrival_year_month, count(*) AS mismatched FROM ed_legacy_attendances
WHERE arrival_year_month IS NULL OR arrival_year_month <> strftime(arrival_ts, '%Y%m')
GROUP BY arrival_year_month"""

ADMISSIONS_COHORT_FUNNEL = f"""
WITH e AS (
    SELECT i.*, s.national_specialty FROM inpatient_episodes i
    LEFT JOIN specialty_map s ON s.local_specialty = i.local_specialty
),
r AS (
    SELECT coalesce(first_episode = 'Y', FALSE) AS r1,
           coalesce(admit_ts > TIMESTAMP '2013-03-31 23:59:59', FALSE) AS r2,
           coalesce(admission_method <> 'EL', FALSE) AS r3,
           coalesce(patient_class = '1' OR discharge_ts IS NULL, FALSE) AS r4,
           coalesce(start_site = 'xq950', FALSE) AS r5,
           coalesce(national_specialty NOT IN ({_EXCLUDED_SPECIALTIES}), FALSE) AS r6,
           coalesce(unit_flag NOT IN ('L', 'O') OR unit_flag IS NULL, FALSE) AS r7
    FROM e
)
SELECT 0 AS step, 'all episodes' AS rule, count(*) AS rows FROM r
UNION ALL SELECT 1, 'first episode', count(*) FILTER (WHERE r1) FROM r
UNION ALL SELECT 2, 'admitted after 2013-03-31', count(*) FILTER (WHERE r1 AND r2) FROM r
UNION ALL SELECT 3, 'not elective', count(*) FILTER (WHERE r1 AND r2 AND r3) FROM r
UNION ALL SELECT 4, 'ordinary or not discharged', count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4) FROM r
UNION ALL SELECT 5, 'main site', count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5) FROM r
UNION ALL SELECT 6, 'acute national specialty', count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6) FROM r
UNION ALL SELECT 7, 'unit flag', count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7) FROM r"""

YEAR_EXCLUSION_SCENARIOS = (
    _with(
        ED_COUNTS_CTE,
        ED_HISTORY_CTE,
        _forecast_ctes("ed_hist", ["department_type", "site"], ["department_type", "site"], "DATE '2024-09-01'"),
        ED_HISTORY_CTE.replace("ed_hist AS", "ed_hist_all AS").replace(" AND year(month_start) <> 2020", ""),
        _forecast_ctes(
            "ed_hist_all", ["department_type", "site"], ["department_type", "site"], "DATE '2024-09-01'", prefix="k"
        ),
    )
    + """
SELECT 'exclude_2020' AS scenario, department_type, site, month_start, forecast FROM f_fc
UNION ALL
SELECT 'keep_2020', department_type, site, month_start, forecast FROM k_fc"""
)

FORECAST_BACKTEST = (
    _with(
        ED_COUNTS_CTE,
        ED_HISTORY_CTE,
        ED_HISTORY_CTE.replace("ed_hist AS", "ed_hist_past AS").replace("DATE '2024-10-01'", "DATE '2023-10-01'"),
        _forecast_ctes(
            "ed_hist_past",
            ["department_type", "site"],
            ["department_type", "site"],
            "DATE '2023-09-01'",
            start="2024-04-01",
            end="2024-09-01",
            base_year=2023,
        ),
    )
    + """
SELECT f.department_type, f.site, f.month_start, f.forecast, h.attendances AS actual,
       abs(f.forecast - h.attendances) / nullif(CAST(h.attendances AS DOUBLE), 0) AS abs_pct_error
FROM f_fc f LEFT JOIN ed_hist h USING (department_type, site, month_start)"""
)

ED_COUNTS_STREAM = _with(ED_COUNTS_CTE) + (
    "SELECT month_start, department_type, attendances FROM ed_counts WHERE source = 'current'"
)

FORECAST_SPINE = _SECTIONED + f""",
series AS (SELECT DISTINCT section, series, {_SECTION_ANCHOR} AS anchor_month FROM sh)
SELECT x.section, x.series, CAST(d AS DATE) AS month_start, CAST(month(d) AS INTEGER) AS moy,
       CASE WHEN d < TIMESTAMP '2025-04-01' THEN 'interim' ELSE 'forecast' END AS phase
FROM series x,
     LATERAL generate_series(CAST(x.anchor_month AS TIMESTAMP) + INTERVAL 1 MONTH, TIMESTAMP '2031-03-01',
                             INTERVAL 1 MONTH) t(d)"""

CHAINED_BASE = _SECTIONED + f""",
prof AS (SELECT section, series, moy, avg(attendances) AS seasonal_mean FROM sh GROUP BY section, series, moy),
ratio AS (
    SELECT section, series, moy,
           seasonal_mean / coalesce(lag(seasonal_mean) OVER (PARTITION BY section, series ORDER BY moy),
                                    last(seasonal_mean) OVER (PARTITION BY section, series ORDER BY moy
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS ratio
    FROM prof
),
anchors AS (
    SELECT section, series, month_start AS anchor_month, attendances AS anchor_value
    FROM sh WHERE month_start = {_SECTION_ANCHOR}
),
chainable AS (
    SELECT a.* FROM anchors a
    WHERE (SELECT count(*) FROM prof p WHERE p.section = a.section AND p.series = a.series) = 12
),
steps AS (
    SELECT c.section, c.series, c.anchor_value, CAST(d AS DATE) AS month_start,
           CASE WHEN CAST(d AS DATE) = c.anchor_month THEN 1.0 ELSE r.ratio END AS step
    FROM chainable c,
         LATERAL generate_series(CAST(c.anchor_month AS TIMESTAMP), TIMESTAMP '2031-03-01', INTERVAL 1 MONTH) t(d)
    JOIN ratio r ON r.section = c.section AND r.series = c.series AND r.moy = month(d)
)
SELECT section, series, month_start,
       anchor_value * exp(sum(ln(step)) OVER (PARTITION BY section, series ORDER BY month_start)) AS base
FROM steps"""

CLOSURE_WINDOW_REMOVED = _with(ALL_HISTORIES) + f"""
SELECT 'ed' AS dataset, department_type || ' Main ED' AS series, month_start, CAST(sum(attendances) AS BIGINT) AS attendances
FROM ed_counts
WHERE {_KEEP_MONTH} AND department_type = '03' AND month_start BETWEEN DATE '2020-10-01' AND DATE '2023-06-01'
GROUP BY department_type, month_start
UNION ALL
SELECT 'satellite', department_type || ' ' || site, month_start, CAST(sum(attendances) AS BIGINT)
FROM sat_counts
WHERE {_KEEP_MONTH} AND department_type IS NOT NULL AND site = 'Westcombe MIU'
  AND month_start BETWEEN DATE '2019-08-01' AND DATE '2020-02-01'
GROUP BY department_type, site, month_start
UNION ALL
SELECT 'admissions', specialty || ' ' || stay_band, month_start, CAST(sum(admissions) AS BIGINT)
FROM adm_counts
WHERE {_KEEP_MONTH} AND specialty IS NOT NULL AND stay_band = '1+ Day LoS' AND month_start = DATE '2024-09-01'
GROUP BY specialty, stay_band, month_start"""

SOURCE_OVERLAP_MONTHS = _with(ED_COUNTS_CTE, SATELLITE_COUNTS_CTE, AMBULANCE_COUNTS_CTE) + """,
stacked AS (
    SELECT 'ed' AS dataset, department_type || ' Main ED' AS series, source, month_start, attendances
    FROM ed_counts WHERE department_type IS NOT NULL
    UNION ALL
    SELECT 'satellite', department_type || ' ' || site, source, month_start, attendances
    FROM sat_counts WHERE department_type IS NOT NULL AND site IS NOT NULL
    UNION ALL
    SELECT 'ambulance', 'Ambulance', source, month_start, arrivals FROM amb_counts
)
SELECT dataset, series, month_start, CAST(count(DISTINCT source) AS INTEGER) AS sources,
       CAST(sum(attendances) AS BIGINT) AS attendances
FROM stacked WHERE month_start IS NOT NULL
GROUP BY dataset, series, month_start HAVING count(DISTINCT source) >= 2"""

_FOLDED_HISTORY_CTE = f"""
adm_folded AS (
    SELECT lower(rtrim(specialty)) AS folded, stay_band, month_start, CAST(month(month_start) AS INTEGER) AS moy,
           CAST(sum(admissions) AS BIGINT) AS attendances
    FROM adm_counts
    WHERE {_KEEP_MONTH} AND specialty IS NOT NULL AND stay_band IS NOT NULL
      AND NOT (stay_band = '1+ Day LoS' AND month_start = DATE '2024-09-01')
    GROUP BY lower(rtrim(specialty)), stay_band, month_start
)"""

ADMISSIONS_FORECAST_FOLDED_NAMES = _with(
    COHORT_CTE,
    _FOLDED_HISTORY_CTE,
    _forecast_ctes("adm_folded", ["folded", "stay_band"], ["stay_band"], _ADMISSIONS_ANCHOR),
) + "SELECT folded, stay_band, month_start, forecast FROM f_fc"

_GRID_CTES = """,
cells AS (
    SELECT section, CASE WHEN section = 4 THEN segment ELSE series END AS series, 'actual' AS kind, month_start,
           attendances AS value
    FROM sh
    UNION ALL
    SELECT section, CASE WHEN section = 4 THEN segment ELSE series END, 'forecast', month_start, forecast FROM f_fc
),
summed AS (
    SELECT section, series, kind, month_start, CAST(sum(value) AS BIGINT) AS value
    FROM cells GROUP BY section, series, kind, month_start
),
grid AS (
    SELECT section, series, CAST(year(month_start) AS INTEGER) AS year, kind,
""" + ",\n".join(
    f"           max(CASE WHEN month(month_start) = {m} THEN value END) AS m{m:02d}" for m in range(1, 13)
) + """
    FROM summed GROUP BY section, series, year(month_start), kind
)
"""

COMBINED_YEAR_GRID = _SECTIONED_FORECAST + _GRID_CTES + "SELECT * FROM grid"

GRID_ROW_COUNTS = _SECTIONED_FORECAST + _GRID_CTES + """
SELECT section, series, count(*) FILTER (WHERE year <= 2024) AS past_rows, count(*) FILTER (WHERE year > 2024) AS future_rows
FROM grid GROUP BY section, series"""

YEAR_ORDINAL = _SECTIONED_FORECAST + _GRID_CTES + """
SELECT section, series, year, CAST(dense_rank() OVER (PARTITION BY section, series ORDER BY year) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT section, series, year FROM grid)"""


def _horizon_labels() -> list[str]:
    labels = []
    for i in range(72):
        y, m = divmod(3 + i, 12)
        labels.append(f"{2025 + y}-{m + 1:02d}-01")
    return labels


COMBINED_WIDE_FORECAST = _SECTIONED_FORECAST + "SELECT section, series,\n" + ",\n".join(
    f"    max(CASE WHEN month_start = DATE '{d}' THEN forecast END) AS \"{d}\"" for d in _horizon_labels()
) + "\nFROM f_fc GROUP BY section, series"

MONTHLY_FORECAST_RUN = _SECTIONED_FORECAST + _GRID_CTES + """
SELECT 'wide_forecast' AS output, count(*) AS rows FROM (SELECT DISTINCT section, series FROM f_fc)
UNION ALL
SELECT 'year_grid', count(*) FROM grid
UNION ALL
SELECT 'uplifts', count(*) * 7 FROM f_growth"""

HISTORY_RESTATEMENT = _with(
    ED_COUNTS_CTE,
    ED_HISTORY_CTE,
    ED_COUNTS_CTE.replace("ed_counts AS", "ed_counts_prev AS").replace(
        "FROM ed_attendances e LEFT JOIN date_dim c ON c.calendar_date = e.arrival_date\n",
        "FROM ed_attendances e LEFT JOIN date_dim c ON c.calendar_date = e.arrival_date\n"
        "    WHERE e.recorded_ts < TIMESTAMP '2024-09-15 00:00:00'\n",
    ),
    ED_HISTORY_CTE.replace("ed_hist AS", "ed_hist_prev AS")
    .replace("FROM ed_counts", "FROM ed_counts_prev")
    .replace("DATE '2024-10-01'", "DATE '2024-09-01'"),
) + """
SELECT coalesce(p.department_type, c.department_type) AS department_type, coalesce(p.site, c.site) AS site,
       coalesce(p.month_start, c.month_start) AS month_start, p.attendances AS previous, c.attendances AS current,
       p.attendances IS DISTINCT FROM c.attendances AS restated
FROM ed_hist_prev p FULL OUTER JOIN ed_hist c
  ON p.department_type = c.department_type AND p.site = c.site AND p.month_start = c.month_start"""

FINANCIAL_YEAR_TOTALS = _SECTIONED_FORECAST + """,
vals AS (
    SELECT section, series, month_start, 'actual' AS kind, attendances AS value FROM sh
    UNION ALL
    SELECT section, series, month_start, 'forecast', forecast FROM f_fc
)
SELECT v.section, v.series, v.kind, d.financial_year, count(*) AS months, CAST(sum(v.value) AS BIGINT) AS total,
       count(*) FILTER (WHERE v.value IS NULL) AS null_months
FROM vals v LEFT JOIN date_dim d ON d.calendar_date = v.month_start
GROUP BY v.section, v.series, v.kind, d.financial_year"""

RECORDING_LAG_PROFILE = """
WITH lags AS (
    SELECT department_type, date_diff('day', arrival_date, CAST(recorded_ts AS DATE)) AS lag
    FROM ed_attendances
    WHERE arrival_date BETWEEN DATE '2017-11-20' AND DATE '2024-10-15' - 121 AND arrival_date <= CAST(recorded_ts AS DATE)
),
buckets AS (
    SELECT department_type,
           CASE WHEN lag = 0 THEN 0 WHEN lag = 1 THEN 1 WHEN lag BETWEEN 2 AND 7 THEN 2 WHEN lag BETWEEN 8 AND 30 THEN 8
                WHEN lag BETWEEN 31 AND 60 THEN 31 WHEN lag BETWEEN 61 AND 120 THEN 61 ELSE 121 END AS lag_days_from
    FROM lags
),
counted AS (SELECT department_type, lag_days_from, count(*) AS rows FROM buckets GROUP BY ALL)
SELECT department_type, CAST(lag_days_from AS INTEGER) AS lag_days_from,
       CAST(CASE lag_days_from WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN 7 WHEN 8 THEN 30 WHEN 31 THEN 60
                               WHEN 61 THEN 120 END AS INTEGER) AS lag_days_to,
       rows,
       sum(rows) OVER (PARTITION BY department_type ORDER BY lag_days_from) * 1.0
           / sum(rows) OVER (PARTITION BY department_type) AS cumulative_share
FROM counted"""

SATELLITE_COUNTS_STREAM = _with(SATELLITE_COUNTS_CTE) + """
SELECT month_start, department_type, site, CAST(sum(attendances) AS BIGINT) AS attendances
FROM sat_counts WHERE source IN ('utc', 'miu') GROUP BY month_start, department_type, site"""

_ONE_PLUS = "section = 4 AND segment = '1+ Day LoS'"


def _past_run(year: int) -> str:
    """The forecast of a run in October of an earlier year, as CTEs ``p<year>_...``."""
    history = f"""
h{year} AS (
    SELECT * FROM sh
    WHERE month_start < DATE '{year}-10-01' AND NOT ({_ONE_PLUS} AND month_start = DATE '{year}-09-01')
)"""
    anchor = f"CASE WHEN {_ONE_PLUS} THEN DATE '{year}-08-01' ELSE DATE '{year}-09-01' END"
    return history + "," + _forecast_ctes(
        f"h{year}", ["section", "series"], ["section", "segment"], anchor,
        start=f"{year + 1}-04-01", end=f"{year + 7}-03-01", base_year=year, prefix=f"p{year}",
    )


_PAST_YEARS = range(2011, 2024)

FORECAST_RANGES = _with(
    ALL_HISTORIES,
    SECTIONED_HISTORY_CTE.replace("sh AS", "sh AS MATERIALIZED"),
    _forecast_ctes("sh", ["section", "series"], ["section", "segment"], _SECTION_ANCHOR),
    *(_past_run(y) for y in _PAST_YEARS),
) + ",\npast AS (" + "\n    UNION ALL ".join(
    f"SELECT {y} AS run_year, section, series, month_start, forecast FROM p{y}_fc" for y in _PAST_YEARS
) + """),
misses AS (
    SELECT p.section, p.series, date_diff('month', make_date(p.run_year + 1, 4, 1), p.month_start) // 12 + 1 AS horizon_year,
           h.attendances / CAST(p.forecast AS DOUBLE) AS miss
    FROM past p JOIN sh h ON h.section = p.section AND h.series = p.series AND h.month_start = p.month_start
    WHERE p.forecast > 0
),
spread AS (
    SELECT section, series, horizon_year, count(*) AS misses,
           quantile_cont(miss, 0.1) AS low, quantile_cont(miss, 0.9) AS high
    FROM misses GROUP BY section, series, horizon_year
),
now AS (SELECT *, date_diff('month', DATE '2025-04-01', month_start) // 12 + 1 AS horizon_year FROM f_fc)
SELECT n.section, n.series, n.month_start, CAST(n.horizon_year AS INTEGER) AS horizon_year, n.forecast,
       coalesce(s.misses, 0) AS misses, n.forecast * s.low AS low, n.forecast * s.high AS high
FROM now n LEFT JOIN spread s ON s.section = n.section AND s.series = n.series AND s.horizon_year = n.horizon_year"""

FORECAST_REVISION = _with(
    ALL_HISTORIES,
    SECTIONED_HISTORY_CTE,
    _forecast_ctes("sh", ["section", "series"], ["section", "segment"], _SECTION_ANCHOR),
    f"""
sh_previous AS (
    SELECT * FROM sh WHERE month_start < DATE '2024-09-01' AND NOT ({_ONE_PLUS} AND month_start = DATE '2024-08-01')
)""",
    _forecast_ctes(
        "sh_previous", ["section", "series"], ["section", "segment"],
        f"CASE WHEN {_ONE_PLUS} THEN DATE '2024-07-01' ELSE DATE '2024-08-01' END", prefix="p",
    ),
) + """
SELECT section, series, month_start, p.forecast AS previous, f.forecast AS current, f.forecast - p.forecast AS change
FROM p_fc p FULL OUTER JOIN f_fc f USING (section, series, month_start)"""

LOW_MONTH_WINDOWS = _with(ED_COUNTS_CTE, SATELLITE_COUNTS_CTE, AMBULANCE_COUNTS_CTE, COHORT_CTE) + """,
whole AS (
    SELECT section, series, month_start, sum(value) AS value FROM (
        SELECT 1 AS section, department_type || ' Main ED' AS series, month_start, attendances AS value FROM ed_counts
        UNION ALL SELECT 2, department_type || ' ' || site, month_start, attendances FROM sat_counts
        UNION ALL SELECT 3, 'Ambulance', month_start, arrivals FROM amb_counts
        UNION ALL SELECT 4, stay_band, month_start, admissions FROM adm_counts WHERE specialty IS NOT NULL
    ) WHERE series IS NOT NULL AND month_start < DATE '2024-10-01' GROUP BY section, series, month_start
),
filled AS (
    SELECT s.section, s.series, CAST(d AS DATE) AS month_start, coalesce(w.value, 0) AS value
    FROM (SELECT section, series, min(month_start) AS a, max(month_start) AS b FROM whole GROUP BY section, series) s,
         LATERAL generate_series(CAST(s.a AS TIMESTAMP), CAST(s.b AS TIMESTAMP), INTERVAL 1 MONTH) t(d)
    LEFT JOIN whole w ON w.section = s.section AND w.series = s.series AND w.month_start = d
),
flagged AS (
    SELECT *, value < typical / 2 AS low, row_number() OVER (PARTITION BY section, series ORDER BY month_start) AS n
    FROM (SELECT *, median(value) OVER (PARTITION BY section, series) AS typical FROM filled)
),
stretches AS (
    SELECT *, count(*) FILTER (WHERE NOT low) OVER (PARTITION BY section, series ORDER BY n) AS stretch FROM flagged
)
SELECT section, series, min(month_start) AS from_month, max(month_start) AS to_month, CAST(count(*) AS INTEGER) AS months,
       CAST(sum(value) AS BIGINT) AS attendances, CAST(any_value(typical) AS DOUBLE) AS typical
FROM stretches WHERE low GROUP BY section, series, stretch"""

ED_MONTH_COMPLETION = """
WITH used AS (
    SELECT e.department_type, c.month_start, e.recorded_ts, date_diff('month', c.month_start, DATE '2024-09-01') AS age
    FROM ed_attendances e JOIN date_dim c ON c.calendar_date = e.arrival_date
    WHERE e.department_type IS NOT NULL AND c.month_start < DATE '2024-10-01' AND e.arrival_date <= CAST(e.recorded_ts AS DATE)
),
seen AS (
    SELECT m.month_start, m.age, k.k,
           (SELECT count(*) FROM used u WHERE u.month_start = m.month_start
              AND u.recorded_ts < m.month_start + to_months(CAST(k.k + 1 AS INTEGER)) + INTERVAL 14 DAY) AS n
    FROM (SELECT DISTINCT month_start, age FROM used) m, LATERAL (SELECT unnest(range(m.age + 1)) AS k) k
),
ratios AS (
    SELECT a.k, coalesce(sum(b.n) / nullif(CAST(sum(a.n) AS DOUBLE), 0), 1) AS f
    FROM seen a JOIN seen b ON b.month_start = a.month_start AND b.k = a.k + 1 GROUP BY a.k
)
SELECT department_type, month_start, count(*) AS recorded,
       coalesce((SELECT product(f) FROM ratios WHERE k >= age), 1) AS factor,
       count(*) * coalesce((SELECT product(f) FROM ratios WHERE k >= age), 1) AS completed
FROM used WHERE recorded_ts < TIMESTAMP '2024-10-15' GROUP BY department_type, month_start, age"""

ED_DAILY_FORECAST = _with(
    ED_COUNTS_CTE, ED_HISTORY_CTE, _forecast_ctes("ed_hist", ["department_type", "site"], ["department_type", "site"], "DATE '2024-09-01'")
) + """,
events AS (
    SELECT department_type, arrival_date AS d FROM ed_attendances
    UNION ALL
    SELECT '01', CAST(arrival_ts AS DATE) FROM ed_legacy_attendances
    WHERE arrival_year_month BETWEEN '201101' AND '201711' AND campus = 'MH'
),
kept_days AS (
    SELECT h.department_type, c.calendar_date, c.day_of_week FROM ed_hist h JOIN date_dim c ON c.month_start = h.month_start
),
weights AS (
    SELECT k.department_type, k.day_of_week, count(e.d) / CAST(count(DISTINCT k.calendar_date) AS DOUBLE) AS w
    FROM kept_days k LEFT JOIN events e ON e.department_type = k.department_type AND e.d = k.calendar_date
    GROUP BY k.department_type, k.day_of_week
)
SELECT f.department_type, f.site, c.calendar_date,
       f.forecast * w.w / sum(w.w) OVER (PARTITION BY f.department_type, f.site, f.month_start) AS expected
FROM f_fc f JOIN date_dim c ON c.month_start = f.month_start
JOIN weights w ON w.department_type = f.department_type AND w.day_of_week = c.day_of_week"""

ED_ADMISSION_CONVERSION = _with(COHORT_CTE) + """,
att AS (
    SELECT DISTINCT e.*, c.month_start FROM ed_attendances e JOIN date_dim c ON c.calendar_date = e.arrival_date
    WHERE e.arrival_ts IS NOT NULL AND c.month_start < DATE '2024-10-01' AND e.patient_id <> 999999999
),
adm AS (
    SELECT DISTINCT i.patient_id, i.admit_ts FROM inpatient_episodes i WHERE i.episode_id IN (SELECT episode_id FROM cohort)
),
owners AS (
    SELECT DISTINCT first(a.attendance_id ORDER BY a.arrival_ts DESC, a.attendance_id DESC) AS attendance_id
    FROM adm m JOIN att a ON a.patient_id = m.patient_id AND a.arrival_ts BETWEEN m.admit_ts - INTERVAL 24 HOUR AND m.admit_ts
    GROUP BY m.patient_id, m.admit_ts
)
SELECT month_start, department_type, count(*) AS attendances, count(o.attendance_id) AS admitted,
       count(o.attendance_id) / CAST(count(*) AS DOUBLE) AS share
FROM att LEFT JOIN owners o USING (attendance_id) GROUP BY month_start, department_type"""

ADMISSIONS_BED_FORECAST = _with(
    COHORT_CTE,
    ADMISSIONS_HISTORY_CTE,
    _forecast_ctes("adm_hist", ["specialty", "stay_band"], ["stay_band"], _ADMISSIONS_ANCHOR),
    COHORT_CTE.split("adm_counts AS")[0].rstrip().rstrip(",").replace("cohort AS", "stays AS").replace(
        "e.specialty,", "e.specialty, e.length_of_stay,"
    ),
) + """,
means AS (
    SELECT specialty, avg(CAST(length_of_stay AS DOUBLE)) AS mean_stay FROM stays
    WHERE stay_band = '1+ Day LoS' AND month_start < DATE '2024-10-01' AND regexp_full_match(length_of_stay, '[0-9]+')
    GROUP BY specialty
)
SELECT f.specialty, f.month_start, f.forecast AS admissions, m.mean_stay,
       f.forecast * m.mean_stay / day(last_day(f.month_start)) AS beds
FROM f_fc f LEFT JOIN means m ON m.specialty = f.specialty WHERE f.stay_band = '1+ Day LoS'"""


def reference_sql() -> dict[str, str]:
    """Every reference statement, by query name."""
    return {
        "ed_monthly_counts": ED_MONTHLY_COUNTS,
        "satellite_monthly_counts": SATELLITE_MONTHLY_COUNTS,
        "ambulance_monthly_counts": AMBULANCE_MONTHLY_COUNTS,
        "admissions_cohort": ADMISSIONS_COHORT,
        "admissions_monthly_counts": ADMISSIONS_MONTHLY_COUNTS,
        "ed_history": ED_HISTORY,
        "satellite_history": SATELLITE_HISTORY,
        "ambulance_history": AMBULANCE_HISTORY,
        "admissions_history": ADMISSIONS_HISTORY,
        "admissions_band_history": ADMISSIONS_BAND_HISTORY,
        "ed_type_forecast": ED_TYPE_FORECAST,
        "satellite_site_forecast": SATELLITE_SITE_FORECAST,
        "ambulance_arrivals_forecast": AMBULANCE_ARRIVALS_FORECAST,
        "admissions_forecast": ADMISSIONS_FORECAST,
        "admissions_forecast_own_growth": ADMISSIONS_FORECAST_OWN_GROWTH,
        "admissions_band_forecast": ADMISSIONS_BAND_FORECAST,
        "series_catalogue": SERIES_CATALOGUE,
        "series_coverage": SERIES_COVERAGE,
        "series_anchor": SERIES_ANCHOR,
        "seasonal_profile": SEASONAL_PROFILE,
        "annualised_totals": ANNUALISED_TOTALS,
        "yoy_growth": YOY_GROWTH,
        "mean_growth": MEAN_GROWTH,
        "horizon_base": HORIZON_BASE,
        "forecast_diagnostics": FORECAST_DIAGNOSTICS,
        "mean_base_forecast": MEAN_BASE_FORECAST,
        "combined_long_forecast": COMBINED_LONG_FORECAST,
        "combined_uplifts": COMBINED_UPLIFTS,
        "calendar_unmatched_events": CALENDAR_UNMATCHED_EVENTS,
        "rows_after_cutoff": ROWS_AFTER_CUTOFF,
        "duplicate_event_rows": DUPLICATE_EVENT_ROWS,
        "unmapped_site_codes": UNMAPPED_SITE_CODES,
        "unmapped_specialties": UNMAPPED_SPECIALTIES,
        "specialty_name_variants": SPECIALTY_NAME_VARIANTS,
        "legacy_month_text_mismatch": LEGACY_MONTH_TEXT_MISMATCH,
        "admissions_cohort_funnel": ADMISSIONS_COHORT_FUNNEL,
        "year_exclusion_scenarios": YEAR_EXCLUSION_SCENARIOS,
        "forecast_backtest": FORECAST_BACKTEST,
        "ed_counts_stream": ED_COUNTS_STREAM,
        "forecast_spine": FORECAST_SPINE,
        "chained_base": CHAINED_BASE,
        "closure_window_removed": CLOSURE_WINDOW_REMOVED,
        "source_overlap_months": SOURCE_OVERLAP_MONTHS,
        "admissions_forecast_folded_names": ADMISSIONS_FORECAST_FOLDED_NAMES,
        "combined_year_grid": COMBINED_YEAR_GRID,
        "grid_row_counts": GRID_ROW_COUNTS,
        "year_ordinal": YEAR_ORDINAL,
        "combined_wide_forecast": COMBINED_WIDE_FORECAST,
        "monthly_forecast_run": MONTHLY_FORECAST_RUN,
        "history_restatement": HISTORY_RESTATEMENT,
        "financial_year_totals": FINANCIAL_YEAR_TOTALS,
        "recording_lag_profile": RECORDING_LAG_PROFILE,
        "forecast_ranges": FORECAST_RANGES,
        "forecast_revision": FORECAST_REVISION,
        "low_month_windows": LOW_MONTH_WINDOWS,
        "quiet_series": QUIET_SERIES,
        "ed_month_completion": ED_MONTH_COMPLETION,
        "ed_daily_forecast": ED_DAILY_FORECAST,
        "ed_admission_conversion": ED_ADMISSION_CONVERSION,
        "admissions_bed_forecast": ADMISSIONS_BED_FORECAST,
        "satellite_counts_stream": SATELLITE_COUNTS_STREAM,
    }
