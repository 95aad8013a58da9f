"""The plans read the same extracts from a database over JDBC.

The database is Derby in embedded in-memory mode, inside the Spark JVM: no
server and no port.
"""

from __future__ import annotations

import os

import pytest

from monthcast.plans import datasets
from monthcast.sources import JdbcTables, read_jdbc, read_table

URL = "jdbc:derby:memory:monthcast_test;create=true"
DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
TABLES = (
    "date_dim",
    "utc_attendances",
    "miu_attendances",
    "miu_legacy_attendances",
    "ed_attendances",
    "ed_legacy_attendances",
    "inpatient_episodes",
    "specialty_map",
)


@pytest.fixture(scope="module")
def derby(spark, sf001, tmp_path_factory):
    # Derby writes its log to the working folder unless told otherwise.
    log = tmp_path_factory.mktemp("derby") / "derby.log"
    spark.sparkContext._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log))
    for name in TABLES:
        df = read_table(spark, sf001, name)
        df.write.format("jdbc").option("url", URL).option("dbtable", name).options(**DRIVER).mode("overwrite").save()
    # Spark creates text columns in Derby as CLOB, which Derby cannot compare,
    # so filters on text are evaluated by Spark rather than pushed down.
    return JdbcTables(
        spark,
        URL,
        properties={**DRIVER, "pushDownPredicate": "false"},
        partitioning={"miu_legacy_attendances": ("record_id", 1, 100_000, 4)},
        count_in_database=False,
    )


@pytest.fixture(scope="module")
def counting(spark, sf001, derby):
    """The same tables with text that the database can group and compare, so that it counts events itself."""
    names = {}
    for name in TABLES:
        columns = (
            f'CAST("{c}" AS VARCHAR(200)) AS "{c}"' if kind == "string" and c not in ("presenting_complaint", "description") else f'"{c}"'
            for c, kind in read_table(spark, sf001, name).dtypes
        )
        names[name] = f"(SELECT {', '.join(columns)} FROM {name}) keyed_{name}"
    return JdbcTables(spark, URL, properties=DRIVER, table_names=names)


COUNTS = [
    datasets.ed_monthly_counts,
    datasets.satellite_monthly_counts,
    datasets.ambulance_monthly_counts,
    datasets.admissions_monthly_counts,
    datasets.main_ed_and_ambulance_counts,
]


@pytest.mark.parametrize("complete_only", [False, True])
@pytest.mark.parametrize("job", COUNTS, ids=lambda job: job.__name__)
def test_only_daily_counts_leave_the_database(spark, sf001, counting, monkeypatch, job, complete_only):
    fetched = []

    def watched(spark, url, query, **options):
        df = read_jdbc(spark, url, query, **options)
        fetched.append((query, df.count()))
        return df

    monkeypatch.setattr("monthcast.sources.tables.read_jdbc", watched)
    result = job(spark, counting, complete_only=complete_only)
    assert sorted(result.collect(), key=str) == sorted(job(spark, sf001, complete_only=complete_only).collect(), key=str)
    for query, rows in fetched:
        lookup = query.endswith(("keyed_date_dim", "keyed_specialty_map"))
        assert lookup or "GROUP BY" in query, query
        if "ed_legacy_attendances" in query:
            assert 0 < rows <= 4600 < read_table(spark, sf001, "ed_legacy_attendances").count()


def test_history_from_jdbc_equals_history_from_parquet(spark, sf001, derby):
    from_db = sorted(datasets.satellite_history(spark, derby).collect())
    from_files = sorted(datasets.satellite_history(spark, sf001).collect())
    assert from_db == from_files


def test_timestamps_survive_the_database(spark, sf001, derby):
    from_db = sorted(datasets.ed_history(spark, derby).collect())
    from_files = sorted(datasets.ed_history(spark, sf001).collect())
    assert from_db == from_files
    legacy = derby.ed_legacy_attendances
    assert dict(legacy.dtypes)["arrival_ts"] == "timestamp_ntz"


def test_aggregating_subquery_counts_at_the_source(spark, sf001, derby):
    # Text columns are stored as CLOB, which Derby only groups after a cast.
    code = 'CAST("site_code" AS VARCHAR(64))'
    sub = f'(SELECT {code} AS "site_code", COUNT(*) AS "n" FROM miu_attendances GROUP BY {code}) AS per_site'
    counted = {r["site_code"]: r["n"] for r in read_jdbc(spark, URL, sub, properties=DRIVER).collect()}
    expected = {r["site_code"]: r["count"] for r in read_table(spark, sf001, "miu_attendances").groupBy("site_code").count().collect()}
    assert counted == expected


def test_partitioned_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        read_jdbc(spark, URL, "utc_attendances", partition_column="attendance_id", properties=DRIVER)


def test_declared_types_survive_the_database(spark, derby):
    df = derby.utc_attendances
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "bigint", "date", "string", "string"]
    assert os.environ.get("TEST_DATA_DIR")
