"""The urgent-care and admissions forecasting job, built on the generic operators.

* ``config``: run parameters (run date, horizon, excluded years, closure and
  immature-data windows) and the business rules (site codes, cohort rules,
  excluded specialty codes).
* ``datasets``: the four datasets (main ED, satellite sites, ambulance
  arrivals, admissions): source counts, clean histories, forecasts.
* ``report``: the four sections side by side, the inputs of the forecast
  explained, and the combined outputs (long, wide, year grid, uplifts).
* ``quality``: checks on the extracts and on what cleaning removes.
* ``backtest``: backtests, rolling-origin accuracy and scenarios.
* ``confidence``: likely ranges, revisions since the last run, months still
  filling up, months unusually low.
* ``capacity``: attendances per day, beds per month, admissions out of the ED.
* ``run``: jobs that store their outputs under the run date.
* ``sql``: reference SQL that states what the queries return, for tests.
"""
