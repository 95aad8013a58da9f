"""Judging the method: backtests, many-origin accuracy and scenario comparisons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.dates import add_months
from monthcast.operators.forecast import Horizon, forecast_demand
from monthcast.operators.history import MONTH, exclude_years, filter_complete_months
from monthcast.operators.rolling import rolling_forecasts
from monthcast.plans import datasets as D
from monthcast.plans import report as R
from monthcast.plans.config import DEFAULT_RUN, ForecastRun
from monthcast.sources.tables import TableSource
from monthcast.sources.storage import materialize


def abs_pct_error(forecast: str = "forecast", actual: str = "actual"):
    """``|forecast - actual| / actual``; NULL when either is NULL or the actual is 0."""
    return F.try_divide(F.abs(F.col(forecast) - F.col(actual)).cast("double"), F.col(actual).cast("double"))


def forecast_backtest(
    spark: SparkSession,
    base_dir: TableSource,
    run: ForecastRun = DEFAULT_RUN,
    backtest_as_of: date = date(2023, 10, 15),
    backtest_horizon: Horizon = Horizon(date(2024, 4, 1), date(2024, 9, 1)),
) -> DataFrame:
    """Reruns the main-ED forecast at an earlier run date and compares it with what happened.

    The earlier run sees the current history up to the month before its date.
    """
    history = materialize(D.ed_history(spark, base_dir, run))
    past = filter_complete_months(history, backtest_as_of)
    fc = forecast_demand(past, D.ED_KEYS, backtest_as_of, backtest_horizon).forecast
    actual = history.select(*D.ED_KEYS, MONTH, F.col("attendances").alias("actual"))
    return fc.join(actual, [*D.ED_KEYS, MONTH], "left").select(
        *D.ED_KEYS, MONTH, "forecast", "actual", abs_pct_error().alias("abs_pct_error")
    )


def year_exclusion_scenarios(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """The main-ED forecast with the abnormal year excluded (as in the monthly run) and kept."""
    whole = materialize(D.ed_history(spark, base_dir, run.with_(exclude_years=())))
    excluded = D.ed_forecast_from(exclude_years(whole, run.exclude_years), run).forecast
    kept = D.ed_forecast_from(whole, run).forecast
    return (
        excluded.withColumn("scenario", F.lit("exclude_2020"))
        .unionByName(kept.withColumn("scenario", F.lit("keep_2020")))
        .select("scenario", *D.ED_KEYS, MONTH, "forecast")
    )


def rolling_errors_from(history: DataFrame, last_origin: date, lead_months: int = 12) -> DataFrame:
    """Forecasts of every series of a stacked history from every month up to ``last_origin``, next to the actuals."""
    fc = rolling_forecasts(history, R.SERIES_KEYS, R.SEGMENT_KEYS, last_origin, lead_months)
    actual = history.select(*R.SERIES_KEYS, MONTH, F.col("attendances").alias("actual"))
    return fc.join(actual, [*R.SERIES_KEYS, MONTH], "left").select(
        "origin", *R.SERIES_KEYS, "lead", MONTH, "forecast", "actual", abs_pct_error().alias("abs_pct_error")
    )


def rolling_origin_errors(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, lead_months: int = 12
) -> DataFrame:
    """Forecasts of every series from every past run month (``origin``), next to the actuals.

    A series is forecast from its second month on, up to the last origin whose
    whole lead lies before the run month. The month that is incomplete at
    the run date is no actual and no anchor; other months have matured since,
    so every forecast is anchored on the month before its origin.
    """
    history = R.sectioned_history(spark, base_dir, run)
    return rolling_errors_from(history, add_months(run.anchor_month, 1 - lead_months), lead_months)


def rolling_origin_accuracy(
    spark: SparkSession,
    base_dir: TableSource,
    run: ForecastRun = DEFAULT_RUN,
    lead_months: int = 12,
) -> DataFrame:
    """Forecast error per section and lead month over many past run months.

    ``forecasts`` counts compared months (actual present, forecast not
    NULL); ``mape`` is the mean absolute percentage error, ``wape`` the sum
    of absolute errors over the sum of actuals and ``bias`` the sum of
    errors over the sum of actuals (positive when the method over-forecasts).
    """
    return accuracy_of(rolling_origin_errors(spark, base_dir, run, lead_months))


def accuracy_of(errors: DataFrame) -> DataFrame:
    """The error measures of :func:`rolling_origin_accuracy` for given forecasts and actuals."""
    errors = errors.filter(F.col("forecast").isNotNull() & F.col("actual").isNotNull())
    err = (F.col("forecast") - F.col("actual")).cast("double")
    return (
        errors.groupBy("section", "lead")
        .agg(
            F.count(F.lit(1)).alias("forecasts"),
            F.count_distinct("origin").cast("int").alias("origins"),
            F.avg("abs_pct_error").alias("mape"),
            F.try_divide(F.sum(F.abs(err)), F.sum(F.col("actual").cast("double"))).alias("wape"),
            F.try_divide(F.sum(err), F.sum(F.col("actual").cast("double"))).alias("bias"),
        )
    )
