"""What patients complain of, and when that changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthcast.functions.texts import composed, letter_words
from monthcast.plans import config as C
from monthcast.plans.config import DEFAULT_RUN, ForecastRun
from monthcast.sources.tables import TableSource, open_tables

#: Attendances per week and word of the complaint that are far above the mean of the eight weeks before (DuckDB dialect).
COMPLAINT_SURGES = r"""
WITH seen AS (
    SELECT DISTINCT e.attendance_id, CAST(date_trunc('week', e.arrival_date) AS DATE) AS week_start, e.presenting_complaint
    FROM ed_attendances e JOIN date_dim c ON c.calendar_date = e.arrival_date
),
words AS (
    SELECT DISTINCT attendance_id, week_start, unnest(regexp_extract_all(nfc_normalize(lower(presenting_complaint)), '[\p{L}\p{M}]+')) AS word
    FROM seen
),
counts AS (SELECT word, week_start, count(*) AS attendances FROM words GROUP BY ALL),
usual AS (
    SELECT a.word, a.week_start, a.attendances, coalesce(sum(b.attendances), 0) / 8.0 AS usual
    FROM counts a LEFT JOIN counts b ON b.word = a.word AND b.week_start BETWEEN a.week_start - 56 AND a.week_start - 7
    GROUP BY ALL
)
SELECT word, week_start, attendances, CAST(usual AS DOUBLE) AS usual FROM usual
WHERE week_start BETWEEN DATE '2018-01-15' AND DATE '2024-10-07' AND attendances >= 5 AND attendances > usual + 3 * sqrt(usual)
"""


def complaint_surges(
    spark: SparkSession, base_dir: TableSource, run: ForecastRun = DEFAULT_RUN, weeks_before: int = 8, least: int = 5
) -> DataFrame:
    """Weeks in which a word became much more common among main-ED complaints: an early sign of an outbreak.

    A week stands out with ``least`` attendances or more and over three
    standard deviations above the mean of the weeks before, taking counts as
    random arrivals. Equal complaints of a week are counted before
    their words are taken, so the work on text grows with the different complaints.
    """
    t = open_tables(spark, base_dir)
    first = C.ED_CURRENT_FROM - timedelta(days=C.ED_CURRENT_FROM.weekday())
    this_week = run.as_of - timedelta(days=run.as_of.weekday())
    known = t.date_dim.select(F.col("calendar_date").alias("arrival_date"))
    complaints = (
        t.ed_attendances.where((F.col("arrival_date") >= F.lit(first)) & (F.col("arrival_date") < F.lit(this_week)))
        .where("presenting_complaint IS NOT NULL")
        .select("attendance_id", "arrival_date", "presenting_complaint")
        .dropDuplicates(["attendance_id"])
        .join(known, "arrival_date", "left_semi")
        .groupBy(F.to_date(F.date_trunc("week", "arrival_date")).alias("week_start"), "presenting_complaint")
        .agg(F.count(F.lit(1)).alias("attendances"))
    )
    words = F.array_distinct(letter_words(composed(F.lower("presenting_complaint"))))
    weekly = complaints.select("week_start", "attendances", F.explode(words).alias("word")).groupBy("word", "week_start").agg(
        F.sum("attendances").alias("attendances")
    )
    before = Window.partitionBy("word").orderBy(F.unix_date("week_start")).rangeBetween(-7 * weeks_before, -7)
    usual = F.coalesce(F.sum("attendances").over(before), F.lit(0)) / weeks_before
    return (
        weekly.withColumn("usual", usual)
        .where(F.col("week_start") >= F.lit(first + timedelta(weeks=weeks_before)))
        .where((F.col("attendances") >= least) & (F.col("attendances") > F.col("usual") + 3 * F.sqrt("usual")))
        .select("word", "week_start", "attendances", "usual")
    )
