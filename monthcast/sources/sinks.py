"""Stored outputs, one folder per run date.

Each output lives at ``<root>/<name>/run_date=<yyyy-mm-dd>/``. Writing a run
overwrites only that run's folder, so a rerun for the same date replaces its
outputs and leaves every other run intact; reading ``<root>/<name>`` gives
all runs with ``run_date`` as a partition column.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def run_path(root: str, name: str, run_date: date) -> str:
    """The folder of output ``name`` for one run date."""
    return posixpath.join(root, name, f"run_date={run_date.isoformat()}")


def write_run_table(
    df: DataFrame,
    root: str,
    name: str,
    run_date: date,
    partition_by: Sequence[str] = (),
    cluster_by_partition: bool = True,
) -> str:
    """Writes ``df`` as the output ``name`` of run ``run_date``; returns its folder.

    With ``partition_by`` each partition value gets its own sub-folder; the
    rows are first clustered by those columns so that each sub-folder is
    written by one task rather than as one small file per task.
    """
    path = run_path(root, name, run_date)
    writer_df = df.repartition(*partition_by) if (partition_by and cluster_by_partition) else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_run_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType,
    run_date: date | None = None,
) -> DataFrame:
    """Reads a stored output back with its declared schema (partition columns included).

    Declaring the schema keeps partition values such as ``'01 Main ED'`` or
    ``'01'`` as text instead of letting discovery infer numbers.
    """
    fields = list(schema.fields)
    if "run_date" not in schema.fieldNames():
        fields.append(T.StructField("run_date", T.DateType(), True))
    df = spark.read.schema(T.StructType(fields)).parquet(posixpath.join(root, name))
    if run_date is not None:
        df = df.filter(F.col("run_date") == F.lit(run_date))
    return df
