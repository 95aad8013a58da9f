"""What the forecasts mean for the hospital: staff per day, beds per month, admissions out of the emergency department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthcast.functions.dates import first_of_month
from monthcast.operators.effects import factor_effects
from monthcast.operators.history import MONTH, attach_month, sum_days_by_month
from monthcast.plans import config as C
from monthcast.plans import datasets as D
from monthcast.plans.config import DEFAULT_RUN, ForecastRun
from monthcast.sources.counting import DAY
from monthcast.sources.storage import materialize
from monthcast.sources.tables import TableSource, open_tables


def _history_by_day(spark: SparkSession, base_dir: TableSource, run: ForecastRun) -> tuple[DataFrame, DataFrame]:
    """The clean main-ED history, and the attendances on each day of its months (NULL on days without any)."""
    t = open_tables(spark, base_dir)
    daily = materialize(D.ed_daily_counts(spark, base_dir, run))
    history = materialize(D.ed_history_from_days(daily, t, run))
    on_days = (
        history.select("department_type", MONTH)
        .join(t.date_dim.select("calendar_date", MONTH, "day_of_week"), MONTH)
        .join(daily.withColumnRenamed("day", "calendar_date"), ["department_type", "calendar_date"], "left")
    )
    return history, on_days


def calendar_effects(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """How much month, weekday and each day around New Year change daily main-ED attendances, for staffing.

    Years have values of their own, so growth does not show up as an effect.
    """
    _, on_days = _history_by_day(spark, base_dir, run)
    month_and_day = F.date_format("calendar_date", "MM-dd")
    days = on_days.select(
        "department_type",
        F.year("calendar_date").alias("year"),
        F.month("calendar_date").alias("month"),
        F.col("day_of_week").alias("weekday"),
        F.when((month_and_day >= "12-24") | (month_and_day <= "01-02"), month_and_day).alias("date"),
        F.coalesce("attendances", F.lit(0)).alias("attendances"),
    )
    return factor_effects(days, ["department_type"], "attendances", base="year", centred=["month", "weekday"], others=["date"])


def ed_daily_forecast(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """The main-ED forecast of each month spread over its days by weekday, for staffing.

    A weekday weighs as much as the mean number of attendances on such days in
    the months of the clean history, days without any included. The days of
    a month add up to its forecast; a NULL forecast gives NULL days.
    """
    t = open_tables(spark, base_dir)
    history, on_days = _history_by_day(spark, base_dir, run)
    days = t.date_dim.select("calendar_date", MONTH, "day_of_week")
    weights = on_days.groupBy("department_type", "day_of_week").agg(
        (F.coalesce(F.sum("attendances"), F.lit(0)) / F.count(F.lit(1))).alias("_weight")
    )
    spread = D.ed_forecast_from(history, run).forecast.join(days, MONTH).join(weights, ["department_type", "day_of_week"], "left")
    month = Window.partitionBy(*D.ED_KEYS, MONTH)
    expected = F.try_divide(F.col("forecast") * F.col("_weight"), F.sum("_weight").over(month))
    return spread.select(*D.ED_KEYS, "calendar_date", expected.alias("expected"))


def admissions_bed_forecast(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Beds that patients staying overnight will occupy, per specialty and month.

    ``beds`` is the forecast of the 1+ day band times the specialty's mean stay
    in days, over the days of the month. The mean covers every complete month,
    excluded years included; stays that are not whole days in digits are left
    out. Admissions are counted per length of stay, so that one scan gives both
    the history and the mean.
    """
    t = open_tables(spark, base_dir)
    every_year = run.with_(exclude_years=())
    counts = materialize(
        sum_days_by_month(
            D.admissions_days(t, every_year, complete_only=True),
            F.col(DAY),
            ["specialty", "length_of_stay"],
            D.calendar(t),
            ["admissions"],
        ).withColumn("stay_band", D.stay_band())
    )
    overnight = F.col("stay_band") == C.ONE_PLUS_DAY_BAND
    whole_days = F.when(F.col("length_of_stay").rlike(r"\A[0-9]+\z"), F.col("length_of_stay")).cast("double")
    stays = (
        counts.where(overnight & (F.col(MONTH) < F.lit(first_of_month(run.as_of))))
        .withColumn("_days", whole_days)
        .where("_days IS NOT NULL")
        .groupBy("specialty")
        .agg((F.sum(F.col("_days") * F.col("admissions")) / F.sum("admissions")).alias("mean_stay"))
    )
    history = materialize(D.admissions_history_from(counts, run))
    forecast = D.admissions_forecast_from(history, run).forecast.where(overnight)
    return forecast.join(stays, "specialty", "left").select(
        "specialty",
        MONTH,
        F.col("forecast").alias("admissions"),
        "mean_stay",
        (F.col("forecast") * F.col("mean_stay") / F.day(F.last_day(MONTH))).alias("beds"),
    )


def ed_admission_conversion(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, within_hours: int = 24
) -> DataFrame:
    """Share of main-ED attendances that lead to a non-elective admission, per month and department type.

    An admission belongs to the same patient's latest attendance at or before
    it, if that is at most ``within_hours`` earlier. So an attendance is admitted
    when the patient's next event is an admission within that time, and one
    window over each patient's events decides it. Unidentified patients share
    one placeholder number; they are left out before the events are shuffled.
    Copies of an attendance stand next to each other and count once.
    """
    t = open_tables(spark, base_dir)
    known = F.col("patient_id") != C.UNIDENTIFIED_PATIENT
    cut = F.lit(first_of_month(run.as_of))

    def event(at: str, admission: bool, *details: str):
        names = ("attendance_id", MONTH, "department_type")
        types = ("long", "date", "string")
        values = details or (F.lit(None),) * 3
        return F.struct(
            F.col(at).alias("at"),
            F.lit(admission).alias("admission"),
            *((F.col(v) if isinstance(v, str) else v).cast(ty).alias(n) for n, ty, v in zip(names, types, values, strict=True)),
        ).alias("event")

    attendances = (
        attach_month(t.ed_attendances.where(known & F.col("arrival_ts").isNotNull() & (F.col("arrival_date") < cut)), F.col("arrival_date"), D.calendar(t))
        .where(F.col(MONTH) < cut)
        .select("patient_id", event("arrival_ts", False, "attendance_id", MONTH, "department_type"))
    )
    admissions = D.cohort_episodes(t, run, complete_only=False).where(known).select("patient_id", event("admit_ts", True))
    following = F.lead("event").over(Window.partitionBy("patient_id").orderBy("event"))
    soon = F.col("next.at") <= F.col("event.at") + F.expr(f"INTERVAL {int(within_hours)} HOURS")
    return (
        attendances.unionByName(admissions)
        .withColumn("next", following)
        .where(~F.col("event.admission") & ~F.col("event").eqNullSafe(F.col("next")))
        .groupBy(F.col("event").getField(MONTH).alias(MONTH), F.col("event.department_type").alias("department_type"))
        .agg(F.count(F.lit(1)).alias("attendances"), F.count_if(F.col("next.admission") & soon).alias("admitted"))
        .withColumn("share", F.col("admitted") / F.col("attendances"))
    )
