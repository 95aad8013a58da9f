"""Readers for the source extracts: Parquet folders and JDBC databases."""

from __future__ import annotations

import os
import re
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.sources.counting import DAY, DailyCount
from monthcast.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Reads one extract with its declared schema.

    Only the columns a plan uses are read: Parquet column pruning and filter
    pushdown apply because nothing here materialises the table.
    """
    declared = schema if schema is not None else SCHEMAS.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the extracts of one folder, e.g. ``Tables(spark, d).ed_attendances``.

    Plans take either a folder path or any object with this interface (such
    as :class:`JdbcTables`) as their source.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def count_days(self, what: DailyCount) -> DataFrame:
        """Events counted per day and key, by whoever holds them."""
        return what.over(self.read(what.table))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)


class JdbcTables(Tables):
    """The same extracts read from a database over JDBC.

    Each table is read with its declared column names and types (columns are
    cast after the read, so a database type such as ``VARCHAR`` or
    ``INTEGER`` arrives as the declared Spark type). ``partitioning`` maps a
    table name to ``(column, lower, upper, partitions)`` for parallel range
    reads of large tables; filters and column pruning are pushed into the
    generated queries by the JDBC source. Monthly counts are made from daily
    counts in the database, so their events are not read at all; with
    ``count_in_database=False`` Spark reads and counts them, for databases that
    cannot group or compare the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        partitioning: dict[str, tuple[str, int, int, int]] | None = None,
        table_names: dict[str, str] | None = None,
        count_in_database: bool = True,
    ):
        super().__init__(spark, url)
        self.url = url
        self.properties = dict(properties or {})
        self.partitioning = dict(partitioning or {})
        self.table_names = dict(table_names or {})
        self.count_in_database = count_in_database

    def count_days(self, what: DailyCount) -> DataFrame:
        if not self.count_in_database:
            return super().count_days(what)
        query = what.query(self.table_names.get(what.table, what.table))
        counted = read_jdbc(self.spark, self.url, query, properties=self.properties)
        types = {DAY: "date", **dict.fromkeys(what.keys, "string"), **dict.fromkeys(what.counts, "long")}
        return counted.select(*(F.col(name).cast(kind).alias(name) for name, kind in types.items()))

    def read(self, name: str) -> DataFrame:
        kw = {}
        if name in self.partitioning:
            col, lo, hi, n = self.partitioning[name]
            kw = {"partition_column": col, "lower_bound": lo, "upper_bound": hi, "num_partitions": n}
        # Event times are zone-free: read database TIMESTAMPs as such, with no
        # shift through the session time zone.
        props = {"preferTimestampNTZ": "true", **self.properties}
        df = read_jdbc(self.spark, self.url, self.table_names.get(name, name), properties=props, **kw)
        declared = SCHEMAS.get(name)
        if declared is None:
            return df
        by_lower = {c.lower(): c for c in df.columns}
        return df.select([F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in declared.fields])


TableSource = str | Tables
"""Where a plan reads its extracts: a folder of ``<table>.parquet`` or a :class:`Tables`."""


def open_tables(spark: SparkSession, source: TableSource) -> Tables:
    """A table source from a folder path, or the given source unchanged."""
    return source if isinstance(source, Tables) else Tables(spark, source)


def source_name(source: TableSource) -> str:
    """A folder name for what is derived from a source: its last path part and a checksum of the whole."""
    place = (source.base_dir if isinstance(source, Tables) else source).rstrip("/")
    return f"{re.sub(r'[^A-Za-z0-9.-]+', '-', place.rsplit('/', 1)[-1])}-{zlib.crc32(place.encode()):08x}"


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_subquery: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Reads a table or a parenthesised, aliased subquery over JDBC.

    Passing an aggregating subquery lets the database count events at the
    source, as the original job did. With ``partition_column`` and bounds the
    read is split into ``num_partitions`` parallel range queries; the
    ``query`` option cannot be combined with partitioning, so ``dbtable`` is
    always used.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_subquery)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("partitioned JDBC reads need lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
