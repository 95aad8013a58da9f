"""What patients do across systems and over time: in bed, recorded twice, coming back, counted over any period."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthcast.functions.dates import event_date, first_of_month
from monthcast.operators.history import MONTH, attach_month, union_by_name
from monthcast.plans import config as C
from monthcast.plans import datasets as D
from monthcast.plans.config import DEFAULT_RUN, ForecastRun
from monthcast.plans.run import output_root
from monthcast.sources.counting import quoted
from monthcast.sources.sinks import write_run_table
from monthcast.sources.storage import materialize
from monthcast.sources.tables import TableSource, open_tables

IDENTIFIED = f"patient_id <> {C.UNIDENTIFIED_PATIENT}"


def _next_full_hour(at: str) -> Column:
    """The first full hour at or after a time; built from the day, so that no time zone plays a part."""
    hour = F.expr(f"CAST(to_date({at}) AS timestamp_ntz) + make_dt_interval(0, hour({at}))")
    return F.when(hour < F.col(at), hour + F.expr("INTERVAL 1 HOUR")).otherwise(hour)


def bed_census(spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN) -> DataFrame:
    """Non-elective patients in bed at the main hospital at every full hour up to the day before the run.

    An admission adds a patient from the next full hour on, a discharge takes
    one away; a running sum gives the number in bed. It is summed over days first, so that no
    task sees more than one small row a day or the hours of one day. Stays that
    do not end after they began are left out; patients without a discharge are still there.
    """
    t = open_tables(spark, base_dir)
    stays = D.cohort_episodes(t, run, complete_only=False).dropDuplicates(["episode_id"])
    moves = (
        stays.where("discharge_ts IS NULL OR discharge_ts > admit_ts")
        .select(
            F.explode(
                F.array(
                    F.struct(_next_full_hour("admit_ts").alias("hour"), F.lit(1).alias("admitted"), F.lit(0).alias("discharged")),
                    F.struct(_next_full_hour("discharge_ts").alias("hour"), F.lit(0).alias("admitted"), F.lit(1).alias("discharged")),
                )
            ).alias("move")
        )
        .select("move.*")
        .groupBy("hour")
        .agg(F.sum("admitted").alias("admitted"), F.sum("discharged").alias("discharged"))
    )
    first = (datetime.fromisoformat(C.ADMISSIONS_AFTER) + timedelta(seconds=1)).date()
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(run.as_of - timedelta(days=1)))).alias("day"))
    hours = days.select("day", F.explode(F.expr("transform(sequence(0, 23), h -> CAST(day AS timestamp_ntz) + make_dt_interval(0, h))")).alias("hour"))
    counted = materialize(hours.join(moves, "hour", "left").fillna(0, ["admitted", "discharged"]))
    change = F.col("admitted") - F.col("discharged")
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    at_start = counted.groupBy("day").agg(F.sum(change).alias("_net")).select("day", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_before"))
    today = Window.partitionBy("day").orderBy("hour")
    return counted.join(at_start, "day").select("hour", (F.col("_before") + F.sum(change).over(today)).alias("in_bed"), "admitted", "discharged")


def match_closest(pairs: DataFrame, left: str, right: str, order: list[str]) -> DataFrame:
    """One-to-one matches: pairs are taken in the given order, each only if neither side is taken yet.

    A pair that comes first among all pairs of both its sides is taken in any
    case. All such pairs are taken at once, pairs that lost a side go, and the
    rest follows in the same way. No side's pairs wait for those of others.
    """
    rest, matched = materialize(pairs), []
    while not rest.isEmpty():
        best = [F.row_number().over(Window.partitionBy(side).orderBy(*order)) == 1 for side in (left, right)]
        ranked = materialize(rest.withColumn("_taken", best[0] & best[1]))
        taken = ranked.where("_taken").drop("_taken")
        matched.append(taken)
        rest = materialize(
            ranked.where("NOT _taken").drop("_taken").join(taken.select(left), left, "left_anti").join(taken.select(right), right, "left_anti")
        )
    return union_by_name(matched) if matched else rest


def events_in_both_systems(
    spark: SparkSession,
    base_dir: TableSource,
    run: ForecastRun = DEFAULT_RUN,
    within_hours: int = 6,
    output_dir: str | None = None,
) -> DataFrame:
    """Main-ED attendances that both systems recorded while they ran in parallel, per month.

    An attendance is matched with the same patient's closest one in the other
    system, at most ``within_hours`` away, each only once. ``double_counted`` are
    those that the monthly counts count in both systems. The matched pairs
    are stored with both ids. Times fall into bands of that many hours and meet only their own and
    the neighbouring bands, so a patient's attendances are not all compared.
    """
    t = open_tables(spark, base_dir)
    current = t.ed_attendances.where(IDENTIFIED).where(F.col("arrival_ts").isNotNull()).select(
        "attendance_id", "patient_id", F.col("arrival_ts").alias("_current")
    )
    counts_too = F.coalesce(F.expr(quoted(D.LEGACY_ED_MONTHS, "`{}`".format)), F.lit(False))
    legacy = t.ed_legacy_attendances.where(IDENTIFIED).where(F.col("campus") == C.ED_LEGACY_CAMPUS).select(
        "legacy_id", "patient_id", F.col("arrival_ts").alias("_legacy"), counts_too.alias("_counted")
    )
    current, legacy = current.dropDuplicates(["attendance_id"]), legacy.dropDuplicates(["legacy_id"])

    def seconds(at: str) -> Column:
        return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'2000-01-01', {at})")

    def micros(at: str) -> Column:
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'2000-01-01', {at})")

    band = within_hours * 3600
    own = current.withColumn("_band", F.floor(seconds("_current") / band))
    near = legacy.withColumn("_band", F.explode(F.array(*(F.floor(seconds("_legacy") / band) + step for step in (-1, 0, 1)))))
    apart = F.abs(micros("_current") - micros("_legacy"))
    pairs = own.join(near, ["patient_id", "_band"]).withColumn("_apart", apart).where(F.col("_apart") <= band * 1_000_000).drop("_band")
    matched = materialize(match_closest(pairs, "attendance_id", "legacy_id", ["_apart", "attendance_id", "legacy_id"]))
    write_run_table(
        matched.select("attendance_id", "legacy_id", F.col("_counted").alias("double_counted")),
        output_root(spark, base_dir, output_dir),
        "attendances_in_both_systems",
        run.as_of,
    )

    def days(df: DataFrame, at: str, **counts: Column) -> DataFrame:
        return df.groupBy(event_date(at).alias("_day")).agg(*(F.count_if(c).alias(name) for name, c in counts.items()))

    every = union_by_name(
        [
            days(current, "_current", current=F.lit(True)),
            days(legacy, "_legacy", legacy=F.lit(True)),
            days(matched, "_current", in_both=F.lit(True), double_counted=F.col("_counted")),
        ]
    )
    parallel = F.col(MONTH).between(F.lit(C.ED_CURRENT_FROM.replace(day=1)), F.lit(C.ED_LEGACY_LAST_MONTH))
    names = ("current", "legacy", "in_both", "double_counted")
    monthly = attach_month(every, F.col("_day"), D.calendar(t)).where(parallel).groupBy(MONTH)
    return monthly.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names))


def linked_attendances(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, within_days: int = 3
) -> DataFrame:
    """Runs of attendances of one patient at any site, each at most ``within_days`` days after the one before."""
    t = open_tables(spark, base_dir)
    known = t.date_dim.select(F.col("calendar_date").alias("arrival_date"))

    def visits(name: str) -> DataFrame:
        rows = t[name].where(IDENTIFIED).where(F.col("arrival_date") < F.lit(run.as_of))
        return rows.select("attendance_id", "patient_id", "arrival_date", F.lit(int(name == "ed_attendances")).alias("main_ed")).dropDuplicates(
            ["attendance_id"]
        )

    every = union_by_name([visits(name) for name in ("ed_attendances", "utc_attendances", "miu_attendances")])
    # One row per patient and day, however often a patient came.
    daily = every.join(known, "arrival_date").groupBy("patient_id", "arrival_date").agg(
        F.count(F.lit(1)).alias("attendances"), F.sum("main_ed").alias("main_ed")
    )
    order = Window.partitionBy("patient_id").orderBy("arrival_date")
    begins = F.coalesce(F.date_diff("arrival_date", F.lag("arrival_date").over(order)) > within_days, F.lit(True))
    return (
        daily.withColumn("_begins", begins.cast("int"))
        .withColumn("_run", F.sum("_begins").over(order))
        .groupBy("patient_id", "_run")
        .agg(
            F.min("arrival_date").alias("from_date"),
            F.max("arrival_date").alias("to_date"),
            F.sum("attendances").alias("attendances"),
            F.sum("main_ed").alias("main_ed"),
        )
        .where("attendances > 1")
        .drop("_run")
    )


def emergency_readmissions(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, within_days: int = 30
) -> DataFrame:
    """Discharges per month and specialty, and how many patients were back as non-elective admissions within 30 days.

    Only months that could be followed for that long by the run date count.
    Admissions and discharges of a patient form one line of time, on which
    each discharge looks ahead; stays are not paired with each other.
    """
    t = open_tables(spark, base_dir)
    # Placed by patient once: copies are then dropped, and each patient's time is followed, without another shuffle.
    stays = D.cohort_episodes(t, run, complete_only=False).where(IDENTIFIED).repartition("patient_id").dropDuplicates(["patient_id", "episode_id"])

    # A stay that ends before it begins would otherwise be its own readmission.
    itself = F.expr(f"admit_ts > discharge_ts AND admit_ts <= discharge_ts + INTERVAL '{within_days}' DAY").cast("int")
    admitted = F.struct(F.col("admit_ts").alias("at"), F.lit(True).alias("admits"), F.lit(0).alias("itself"))
    discharged = F.struct(F.col("discharge_ts").alias("at"), F.lit(False).alias("admits"), itself.alias("itself"))
    moves = stays.select("patient_id", "specialty", event_date("discharge_ts").alias("day"), F.explode(F.array(admitted, discharged)).alias("move")).select(
        "patient_id", "specialty", "day", "move.*"
    )
    later = F.expr(
        "count_if(admits) OVER (PARTITION BY patient_id ORDER BY at "
        f"RANGE BETWEEN INTERVAL '0 00:00:00.000001' DAY TO SECOND FOLLOWING AND INTERVAL '{within_days} 00:00:00' DAY TO SECOND FOLLOWING)"
    )
    back = moves.where("at IS NOT NULL").withColumn("_back", later > F.col("itself")).where("NOT admits")
    followed = first_of_month(run.as_of - timedelta(days=within_days))
    daily = back.groupBy("day", "specialty").agg(F.count(F.lit(1)).alias("discharges"), F.count_if("_back").alias("readmitted"))
    return (
        attach_month(daily, F.col("day"), D.calendar(t))
        .where(F.col(MONTH) < F.lit(followed))
        .groupBy(MONTH, "specialty")
        .agg(F.sum("discharges").alias("discharges"), F.sum("readmitted").alias("readmitted"))
        .withColumn("share", F.col("readmitted") / F.col("discharges"))
    )


def patients_over_any_period(
    spark: SparkSession,
    base_dir: TableSource,
    run: ForecastRun = DEFAULT_RUN,
    first_month: date = C.ED_CURRENT_FROM.replace(day=1),
    output_dir: str | None = None,
) -> DataFrame:
    """How many different patients each main-ED department type saw in every span of complete months, within 5 percent.

    One sketch per type and month is stored. Sketches of neighbouring months
    are merged step by step, so every span is answered from these alone.
    """
    t = open_tables(spark, base_dir)
    seen = t.ed_attendances.where(IDENTIFIED).where(F.col("department_type").isNotNull())
    dated = attach_month(seen, F.col("arrival_date"), D.calendar(t)).where(F.col(MONTH).between(F.lit(first_month), F.lit(run.anchor_month)))
    # 2^14 counters: a standard error of 0.8 percent.
    monthly = materialize(dated.groupBy("department_type", MONTH).agg(F.hll_sketch_agg("patient_id", F.lit(14)).alias("sketch")))
    write_run_table(monthly, output_root(spark, base_dir, output_dir), "ed_patient_sketches", run.as_of)

    spans = monthly.select("department_type").distinct().select(
        "department_type", F.explode(F.sequence(F.lit(first_month), F.lit(run.anchor_month), F.expr("INTERVAL 1 MONTH"))).alias("from_month")
    )
    later = monthly.groupBy("department_type").agg(F.map_from_entries(F.collect_list(F.struct(MONTH, "sketch"))).alias("sketches"))
    last = F.lit(run.anchor_month)
    grown = F.aggregate(
        F.sequence("from_month", last, F.expr("INTERVAL 1 MONTH")),
        F.expr("struct(CAST(NULL AS binary) AS sketch, CAST(array() AS array<struct<to_month: date, patients: double>>) AS found)"),
        lambda held, month: _with_month(held, month, F.try_element_at("sketches", month)),
        lambda held: held["found"],
    )
    return (
        spans.join(later, "department_type")
        .select("department_type", "from_month", F.explode(grown).alias("span"))
        .select("department_type", "from_month", "span.to_month", "span.patients")
    )


def _with_month(held: Column, month: Column, sketch: Column) -> Column:
    """The patients up to one more month: the merged sketch, and the list of months with their estimates."""
    merged = F.when(sketch.isNull(), held["sketch"]).when(held["sketch"].isNull(), sketch).otherwise(F.hll_union(held["sketch"], sketch))
    patients = F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("double")
    return F.struct(merged.alias("sketch"), F.concat(held["found"], F.array(F.struct(month.alias("to_month"), patients.alias("patients")))).alias("found"))
