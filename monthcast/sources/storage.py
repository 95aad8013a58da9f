"""Where jobs keep their stored tables and working folders.

On a cluster every executor must see the same folder, so the root comes
from the session's ``spark.checkpoint.dir``. Only a local session without
that setting gets a private temporary folder of its own.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _context_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext handle (Spark Connect) only
        # know the setting through the session conf.
        return None


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for stored tables and checkpoints.

    It is the session's ``spark.checkpoint.dir``; checkpoints are pointed at
    it too when the context has none yet. Only a local session without the
    setting gets a private temporary folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    in_context = _context_dir(spark)
    if configured:
        if in_context is None:
            try:
                spark.sparkContext.setCheckpointDir(configured)
            except Exception:
                # A Spark Connect session cannot set it; its server
                # checkpoints to the same configured folder.
                return configured
        return configured
    if in_context:
        return in_context
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="monthcast-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def store_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """Root of the stored outputs: ``output_dir`` if given, else a folder in the shared dir."""
    return output_dir if output_dir else posixpath.join(shared_dir(spark), "monthcast-store")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named working folder in the shared dir, one per call."""
    return posixpath.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder and returns a DataFrame over it.

    Used for small intermediate tables (one row per series and month) that
    several branches of a plan read: the sources behind them are scanned once
    and the lineage is cut, so a lost executor recomputes from the
    checkpoint rather than from the event tables.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
