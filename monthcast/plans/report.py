"""The forecast report: the four forecasts side by side, with their inputs explained.

Sections are 1 main ED, 2 satellite sites, 3 ambulance arrivals and 4
admissions (at specialty level). A series is labelled by its key values
joined by one space in key order; its growth segment is the series itself
in sections 1-3 and the stay band in section 4, whose growth is pooled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.keys import series_label
from monthcast.operators.forecast import ForecastResult, forecast_demand, series_anchor
from monthcast.operators.growth import annualised_totals, mean_growth, yoy_growth
from monthcast.operators.history import MONTH, MOY, MonthWindow, exclude_windows, union_by_name
from monthcast.operators.reshape import grid_row_counts as _grid_row_counts
from monthcast.operators.reshape import pivot_forecast_wide, pivot_year_grid, rollup
from monthcast.operators.reshape import year_ordinal as _year_ordinal
from monthcast.operators.seasonal import seasonal_profile as _seasonal_profile
from monthcast.operators.seasonal import series_catalogue as _series_catalogue
from monthcast.operators.seasonal import series_coverage as _series_coverage
from monthcast.operators.spine import chained_base as _chained_base
from monthcast.operators.spine import forecast_spine as _forecast_spine
from monthcast.plans import config as C
from monthcast.plans import datasets as D
from monthcast.plans.config import DEFAULT_RUN, ForecastRun
from monthcast.sources.storage import materialize
from monthcast.sources.tables import TableSource, open_tables

SERIES_KEYS = ["section", "series"]
SEGMENT_KEYS = ["section", "segment"]

ED, SATELLITE, AMBULANCE, ADMISSIONS = 1, 2, 3, 4


def _sectioned(df: DataFrame, section: int, label: Column, segment: Column) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        label.alias("series"),
        segment.alias("segment"),
        MONTH,
        MOY,
        "attendances",
    )


def sectioned_history(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, materialized: bool = True
) -> DataFrame:
    """The four clean histories stacked: ``section, series, segment, month_start, moy, attendances``.

    The stacked history feeds several branches (profile, anchors, growth,
    grid), so by default it is computed once and checkpointed; it holds one
    row per series and month, however many events lie behind it.
    """
    ed_amb = D.main_ed_and_ambulance_history(spark, base_dir, run, ED, AMBULANCE)
    sat = D.satellite_history(spark, base_dir, run)
    adm = D.admissions_history(spark, base_dir, run)
    ed_amb_label = F.when(
        F.col("section") == ED, series_label("key", F.lit(C.MAIN_ED_SITE))
    ).otherwise(F.col("key"))
    sat_label = series_label("department_type", "site")
    adm_label = series_label("specialty", "stay_band")
    stacked = union_by_name(
        [
            ed_amb.select(
                "section", ed_amb_label.alias("series"), ed_amb_label.alias("segment"), MONTH, MOY, "attendances"
            ),
            _sectioned(sat, SATELLITE, sat_label, sat_label),
            _sectioned(adm, ADMISSIONS, adm_label, F.col("stay_band")),
        ]
    )
    return materialize(stacked) if materialized else stacked


def without_immature_month(history: DataFrame, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """A stacked history without the month in which the 1+ day band is incomplete at the run date."""
    windows = [
        MonthWindow("segment", w.value, w.first_month, w.last_month, where=(("section", ADMISSIONS),))
        for w in run.admissions_windows
    ]
    return exclude_windows(history, windows)


def report_series() -> Column:
    """The series that reports show: admissions by stay band, the others as they are."""
    return F.when(F.col("section") == ADMISSIONS, F.col("segment")).otherwise(F.col("series"))


def section_anchor_month(run: ForecastRun = DEFAULT_RUN) -> Column:
    """Anchor month per sectioned series: the run's anchor, or the override of the 1+ day band."""
    default = F.lit(run.anchor_month)
    override = (F.col("section") == ADMISSIONS) & (F.col("segment") == C.ONE_PLUS_DAY_BAND)
    return F.when(override, F.lit(run.admissions_one_plus_anchor)).otherwise(default)


def sectioned_forecast(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, chain: bool = True
) -> ForecastResult:
    """All four forecasts as one plan over the stacked histories."""
    return sectioned_forecast_from(sectioned_history(spark, base_dir, run), run, chain)


def sectioned_forecast_from(history: DataFrame, run: ForecastRun = DEFAULT_RUN, chain: bool = True) -> ForecastResult:
    """The forecast rule of each section applied to a stacked history."""
    return forecast_demand(
        history,
        SERIES_KEYS,
        run.as_of,
        run.horizon,
        growth_keys=SEGMENT_KEYS,
        anchor_month=section_anchor_month(run),
        chain=chain,
    )


# ---------------------------------------------------------------- inputs explained


def series_catalogue(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Every series of the four histories with its first and last month, month count and total."""
    return _series_catalogue(sectioned_history(spark, base_dir, run), SERIES_KEYS)


def seasonal_profile(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Each series' mean per month of year and its ratio to the previous present month's mean."""
    return _seasonal_profile(sectioned_history(spark, base_dir, run), SERIES_KEYS)


def series_anchors(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Each series' starting actual: its value in its anchor month (no row when it has none)."""
    return series_anchor(sectioned_history(spark, base_dir, run), SERIES_KEYS, section_anchor_month(run))


def series_coverage(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Distinct months of year per series, and whether the seasonal chain can be used."""
    return _series_coverage(sectioned_history(spark, base_dir, run), SERIES_KEYS)


def annualised_segment_totals(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Each growth segment's yearly totals scaled to twelve months by its rows present."""
    return annualised_totals(sectioned_history(spark, base_dir, run), SEGMENT_KEYS)


def segment_yoy_growth(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Each segment's annualised total over that of its previous year present (gaps count as one step)."""
    annual = annualised_totals(sectioned_history(spark, base_dir, run), SEGMENT_KEYS)
    return yoy_growth(annual, SEGMENT_KEYS).select(*SEGMENT_KEYS, "year", F.col("previous_year").cast("int"), "ratio")


def segment_mean_growth(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Each segment's growth factor: the mean of its year-on-year ratios, with its number of years."""
    return mean_growth(sectioned_history(spark, base_dir, run), SEGMENT_KEYS)


def forecast_spine(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Every series' months after its anchor month to the horizon end, as interim or forecast."""
    series = (
        sectioned_history(spark, base_dir, run)
        .select(*SERIES_KEYS, "segment")
        .distinct()
        .withColumn("anchor_month", section_anchor_month(run))
    )
    return _forecast_spine(series, SERIES_KEYS, run.horizon)


def chained_base(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Each chainable series projected month by month from its anchor by successive seasonal ratios."""
    return _chained_base(sectioned_history(spark, base_dir, run), SERIES_KEYS, section_anchor_month(run), run.horizon)


def horizon_base(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Each series' base per horizon month before growth, and whether it was chained or averaged."""
    return sectioned_forecast(spark, base_dir, run).base


def mean_base_forecast(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Every series forecast from its seasonal means alone, ignoring anchors, with the same growth."""
    return sectioned_forecast(spark, base_dir, run, chain=False).forecast.select(*SERIES_KEYS, MONTH, "forecast")


def forecast_diagnostics(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Per series: anchor present, months of year, method, growth and forecast rows (NULL ones counted)."""
    return sectioned_forecast(spark, base_dir, run).diagnostics


# ---------------------------------------------------------------- combined outputs


def long_forecast_from(result: ForecastResult) -> DataFrame:
    """The forecast rows of a sectioned result: ``section, series, month_start, forecast``."""
    return result.forecast.select(*SERIES_KEYS, MONTH, "forecast")


def uplifts_from(result: ForecastResult) -> DataFrame:
    """The uplift rows of a sectioned result: ``section, segment, year, growth, uplift``."""
    return result.uplifts.select(*SEGMENT_KEYS, F.col("year").cast("int"), "growth", "uplift")


def combined_long_forecast(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """The four forecasts stacked: ``section, series, month_start, forecast``.

    Computed as one plan over the stacked histories; each section's rows
    equal those of its own forecasting job.
    """
    return long_forecast_from(sectioned_forecast(spark, base_dir, run))


def combined_uplifts(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Every growth segment's growth and compounded uplift per horizon year."""
    return uplifts_from(sectioned_forecast(spark, base_dir, run))


def combined_wide_forecast_from(long: DataFrame, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """One row per section and series, one column per horizon month, ordered by section then series."""
    wide = pivot_forecast_wide(long, SERIES_KEYS, run.horizon.start, run.horizon.end)
    return wide.orderBy("section", "series")


def combined_wide_forecast(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """The four forecasts with one row per section and series and one column per horizon month."""
    return combined_wide_forecast_from(combined_long_forecast(spark, base_dir, run), run)


def band_forecast_from(admissions: ForecastResult) -> DataFrame:
    """The specialty forecasts summed per stay band and month (NULLs ignored)."""
    return rollup(admissions.forecast, ["stay_band", MONTH], "forecast")


def admissions_band_forecast(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """The specialty-level admissions forecast summed per stay band and month."""
    return band_forecast_from(D.admissions_forecast(spark, base_dir, run))


def year_grid_from(history: DataFrame, result: ForecastResult) -> DataFrame:
    """History and forecast per series and year, one column per month of year.

    ``history`` is the stacked history and ``result`` its sectioned
    forecast. Admissions appear at stay-band level: both their actuals and
    their (already truncated) forecasts are summed over specialties. A year
    that has both actuals and forecasts gives one row of each kind.
    """
    grid_series = report_series()
    actual = history.select("section", grid_series.alias("series"), MONTH, F.col("attendances").alias("value"))
    forecast = result.forecast.select("section", grid_series.alias("series"), MONTH, F.col("forecast").alias("value"))
    cells = (
        actual.withColumn("kind", F.lit("actual"))
        .unionByName(forecast.withColumn("kind", F.lit("forecast")))
        .groupBy("section", "series", "kind", MONTH)
        .agg(F.sum("value").cast("long").alias("value"))
    )
    grid = pivot_year_grid(cells, ["section", "series", "kind"], "value")
    return grid.select("section", "series", "year", "kind", *[f"m{m:02d}" for m in range(1, 13)])


def combined_year_grid(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """History and forecast per series and year, one column per month of year (admissions by band)."""
    history = sectioned_history(spark, base_dir, run)
    return year_grid_from(history, sectioned_forecast_from(history, run))


def grid_row_counts(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Each report series' grid rows up to and after the run year (both kinds)."""
    return _grid_row_counts(combined_year_grid(spark, base_dir, run), SERIES_KEYS, run.as_of.year)


def year_ordinal(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Each report series' distinct years numbered in order for charting."""
    return _year_ordinal(combined_year_grid(spark, base_dir, run), SERIES_KEYS)


def financial_year_totals(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Actual and forecast totals per series and financial year (April to March).

    The horizon runs April to March, the financial year, so this is the unit
    in which the forecast is read. Each month is labelled with the calendar's
    financial year. ``months`` counts the months present, ``total`` sums their
    values (NULL forecasts ignored) and ``null_months`` counts NULL forecasts.
    Admissions are at specialty level, as in the long forecast.
    """
    history = sectioned_history(spark, base_dir, run)
    result = sectioned_forecast_from(history, run)
    values = history.select(*SERIES_KEYS, MONTH, F.lit("actual").alias("kind"), F.col("attendances").alias("value")).unionByName(
        result.forecast.select(*SERIES_KEYS, MONTH, F.lit("forecast").alias("kind"), F.col("forecast").alias("value"))
    )
    fy = open_tables(spark, base_dir).date_dim.select(F.col("calendar_date").alias(MONTH), "financial_year")
    return (
        values.join(fy, MONTH, "left")
        .groupBy(*SERIES_KEYS, "kind", "financial_year")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.sum("value").cast("long").alias("total"),
            F.count_if(F.col("value").isNull()).alias("null_months"),
        )
    )
