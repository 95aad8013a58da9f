"""Session settings the plans are written for.

On a cluster the session comes from the platform; :func:`recommended_conf`
lists the settings worth carrying over. :func:`local_session` builds a
single-machine session for development.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings the plans rely on.

    * ANSI mode: bad casts and divisions fail instead of producing garbage;
      the plans use ``try_divide`` where a zero is legitimate.
    * AQE: coalesces the many small shuffle partitions that the aggregated
      (series x month) stages produce, and splits skewed ones.
    * A session time zone of UTC: all event times are zone-free, so nothing
      should depend on the machine's zone.
    * AQE sizes coalesced shuffle partitions by the advisory size rather
      than keeping the default parallelism: after the first aggregate every
      stage holds series-sized data, which would otherwise run as many
      near-empty tasks.
    * Large scan splits: event scans feed a partial aggregate whose state is
      one row per (month, key), so a task's memory does not grow with its
      split; bigger splits mean fewer tasks to schedule over a large table.
    """
    return {
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.files.maxPartitionBytes": "512m",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "monthcast") -> SparkSession:
    """A local session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in recommended_conf(shuffle_partitions).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark
