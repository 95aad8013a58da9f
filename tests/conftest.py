"""Shared fixtures: a local Spark session and DuckDB over the same extracts.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from monthcast.session import recommended_conf


def data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return value


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("monthcast-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in recommended_conf(shuffle_partitions=8).items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="monthcast-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture
def out_dir() -> str:
    return tempfile.mkdtemp(prefix="monthcast-out-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every extract of ``folder`` registered as a view."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            path = os.path.join(folder, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "item"):
        v = v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same multiset of rows over the expected columns; floats compared with a tolerance."""
    cols = list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e, strict=True):
        for x, y in zip(ra, re_, strict=True):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (ra, re_)
            else:
                assert x == y, (ra, re_)
