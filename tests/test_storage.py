"""Where stored tables and working folders go."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from monthcast.sources import read_run_table, run_path, scratch_dir, shared_dir, store_root, write_run_table


def test_shared_dir_is_the_sessions_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert shared_dir(spark) == (configured or spark.sparkContext.getCheckpointDir())


def test_scratch_dirs_are_fresh_and_inside_the_shared_dir(spark):
    a, b = scratch_dir(spark, "work"), scratch_dir(spark, "work")
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))


def test_store_root_prefers_the_given_folder(spark, out_dir):
    assert store_root(spark, out_dir) == out_dir
    assert store_root(spark).startswith(shared_dir(spark))


def test_run_tables_round_trip_and_keep_text_partitions(spark, out_dir):
    df = spark.createDataFrame([("01 Main ED", 1), ("0 Day LoS", 2)], "series string, v long")
    write_run_table(df, out_dir, "t", date(2024, 10, 15), partition_by=("series",))
    write_run_table(df.withColumn("v", F.col("v") * 10), out_dir, "t", date(2024, 11, 15), partition_by=("series",))
    back = read_run_table(spark, out_dir, "t", df.schema)
    rows = sorted((r["series"], r["v"], r["run_date"]) for r in back.collect())
    assert rows == [
        ("0 Day LoS", 2, date(2024, 10, 15)),
        ("0 Day LoS", 20, date(2024, 11, 15)),
        ("01 Main ED", 1, date(2024, 10, 15)),
        ("01 Main ED", 10, date(2024, 11, 15)),
    ]
    assert run_path(out_dir, "t", date(2024, 10, 15)).endswith("t/run_date=2024-10-15")
