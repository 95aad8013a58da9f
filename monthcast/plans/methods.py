"""Other ways to forecast the same series, and what makes older history misleading."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthcast.functions.numeric import truncate_count
from monthcast.operators.forecast import ForecastResult, forecast_demand
from monthcast.operators.history import MONTH, MOY
from monthcast.operators.shifts import level_shifts as _level_shifts
from monthcast.operators.smoothing import smoothed_levels
from monthcast.plans import datasets as D
from monthcast.plans import report as R
from monthcast.plans.confidence import yearly_runs
from monthcast.plans.config import DEFAULT_RUN, ForecastRun
from monthcast.sources.storage import materialize
from monthcast.sources.tables import TableSource


def level_shifts(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Months at which a reported series changed its level for good, so that older history misleads its forecast."""
    history = R.sectioned_history(spark, base_dir, run, materialized=False)
    reported = history.groupBy("section", R.report_series().alias("series"), MONTH, MOY).agg(F.sum("attendances").alias("attendances"))
    return _level_shifts(reported, R.SERIES_KEYS)


def smoothed_forecast(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Every series forecast from a level that weighs recent months more, instead of from one anchor month.

    Seasonal means and growth are those of the forecast from means alone.
    ``miss`` is how far the level missed the next month on average.
    """
    history = R.sectioned_history(spark, base_dir, run)
    return smoothed_forecast_from(history, R.sectioned_forecast_from(history, run, chain=False))


def smoothed_forecast_from(history: DataFrame, means: ForecastResult, run_keys: Sequence[str] = ()) -> DataFrame:
    """The smoothed forecast of a stacked history, given its forecast from means alone; ``run_keys`` tell several runs apart."""
    series, segment = [*run_keys, *R.SERIES_KEYS], [*run_keys, *R.SEGMENT_KEYS]
    levels = smoothed_levels(history, [*series, "segment"])
    return (
        means.base.join(levels, series)
        .withColumn("year", F.year(MONTH))
        .join(means.uplifts.select(*segment, "year", "uplift"), [*segment, "year"], "left")
        .select(*series, MONTH, truncate_count(F.col("level") * F.col("base") * F.col("uplift")).alias("forecast"), "weight", "miss")
    )


#: Ways to forecast a series; the first of those that missed equally little is taken.
METHODS = ("chained", "smoothed", "mean")


def method_forecasts(history: DataFrame, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Forecasts by each of :data:`METHODS`, one column each, for this run and that of every earlier year.

    ``history`` is the stacked history with its immature month. ``years_back``
    tells the runs apart; months are those of this run's horizon. Rows are those of the chained forecast.
    """
    seen = materialize(yearly_runs(history, run))
    keys = ["years_back", *R.SERIES_KEYS]

    def forecast(chain: bool) -> ForecastResult:
        growth_keys = ["years_back", *R.SEGMENT_KEYS]
        return forecast_demand(seen, keys, run.as_of, run.horizon, growth_keys, anchor_month=R.section_anchor_month(run), chain=chain)

    means = forecast(chain=False)
    found = {"chained": forecast(chain=True).forecast, "smoothed": smoothed_forecast_from(seen, means, ["years_back"]), "mean": means.forecast}
    columns = [found[m].select(*keys, MONTH, F.col("forecast").alias(m)) for m in METHODS]
    return reduce(lambda left, right: left.join(right, [*keys, MONTH], "left"), columns)


def method_errors(forecasts: DataFrame, actual: DataFrame) -> DataFrame:
    """How far each method missed in a series' past: the sum of its misses over the sum of the actual values.

    Only forecasts of earlier years count, and only months for which every
    method has one and an actual value is known, so that all are judged on the same months.
    """
    compared = (
        forecasts.where("years_back > 0")
        .dropna(subset=list(METHODS))
        .withColumn(MONTH, F.add_months(MONTH, F.col("years_back") * -12))
        .join(actual.select(*R.SERIES_KEYS, MONTH, "attendances"), [*R.SERIES_KEYS, MONTH])
    )
    missed = [(F.sum(F.abs(F.col(m) - F.col("attendances"))) / F.sum("attendances")).alias(m) for m in METHODS]
    return compared.groupBy(*R.SERIES_KEYS).agg(F.count(F.lit(1)).alias("months"), *missed)


def choose_method(forecasts: DataFrame, errors: DataFrame) -> DataFrame:
    """This run's forecasts, each by the method that missed least in its series' past (to 9 places)."""
    options = [F.struct(F.round(m, 9).alias("rounded"), F.lit(i).alias("place"), F.lit(m).alias("method"), F.col(m).alias("error")) for i, m in enumerate(METHODS)]
    best = errors.select(*R.SERIES_KEYS, F.array_min(F.array(*options)).alias("_best")).select(*R.SERIES_KEYS, "_best.method", "_best.error")
    chosen = forecasts.where("years_back = 0").join(best, R.SERIES_KEYS, "left").fillna(METHODS[0], ["method"])
    value = F.coalesce(*(F.when(F.col("method") == m, F.col(m)) for m in METHODS))
    return chosen.select(*R.SERIES_KEYS, MONTH, "method", "error", value.alias("forecast"))


def reconciled_forecast(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """The admissions forecasts per specialty, adjusted to agree with the forecast of their stay band as a whole.

    Both forecasts give way: the squared changes of the specialties and of the
    band, each over its own forecast, are as small as possible together. With
    ``S`` the specialties' sum, ``F`` the band's forecast and ``V`` the larger of ``F``
    and 1, the least-squares solution multiplies every specialty by ``(V + F) / (V + S)``.
    """
    history = materialize(D.admissions_history(spark, base_dir, run))
    by_specialty = D.admissions_forecast_from(history, run).forecast
    bands = history.groupBy("stay_band", MONTH, MOY).agg(F.sum("attendances").cast("long").alias("attendances"))
    by_band = forecast_demand(bands, ["stay_band"], run.as_of, run.horizon, anchor_month=D.admissions_anchor(run)).forecast
    both = by_specialty.join(by_band.withColumnRenamed("forecast", "band_forecast"), ["stay_band", MONTH], "left")
    band, own = F.col("band_forecast"), F.col("forecast")
    weight = F.greatest(band, F.lit(1))
    total = F.sum(F.when(own > 0, own)).over(Window.partitionBy("stay_band", MONTH))
    agreed = F.when((own > 0) & band.isNotNull(), own * (weight + band) / (weight + total)).otherwise(own.cast("double"))
    return both.select("specialty", "stay_band", MONTH, "forecast", "band_forecast", agreed.alias("reconciled"))
