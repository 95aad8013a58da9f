"""Daily event counts that a source makes itself: Spark over files, a database in its own query.

A count is stated once, in the plain SQL that Spark and databases share. Over a
database only the counts leave it, however many events lie behind them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = "day"


@dataclass(frozen=True)
class DailyCount:
    """Events of ``table`` counted per day and key.

    ``day``, ``keys``, ``where`` and ``counts`` are SQL expressions with columns in
    braces: ``"{campus} = 'MH'"``. Dates and timestamps are compared with text
    (``'2024-10-01'``, ``'2024-10-01 00:00:00'``), which every database takes.
    ``keys`` names the output columns, ``counts`` the counts with their
    conditions. An event counts only where all of ``where`` are true.
    """

    table: str
    day: str
    keys: Mapping[str, str] = field(default_factory=dict)
    where: tuple[str, ...] = ()
    counts: Mapping[str, str] = field(default_factory=lambda: {"attendances": "1 = 1"})

    def over(self, events: DataFrame) -> DataFrame:
        """The counts computed by Spark from the table's rows."""

        def column(sql: str):
            return F.expr(quoted(sql, "`{}`".format))

        for condition in self.where:
            events = events.where(column(condition))
        return events.groupBy(column(self.day).alias(DAY), *(column(sql).alias(name) for name, sql in self.keys.items())).agg(
            *(F.count_if(column(sql)).alias(name) for name, sql in self.counts.items())
        )

    def query(self, table: str, quote: Callable[[str], str] = '"{}"'.format) -> str:
        """The same counts as a subquery for a database, which knows the table as ``table``."""
        groups = {DAY: self.day, **self.keys}
        columns = [f"{quoted(sql, quote)} AS {quote(name)}" for name, sql in groups.items()]
        columns += [f"CASE WHEN {quoted(sql, quote)} THEN 1 ELSE 0 END AS {quote(name)}" for name, sql in self.counts.items()]
        by = ", ".join(map(quote, groups))
        sums = ", ".join(f"SUM({quote(name)}) AS {quote(name)}" for name in self.counts)
        where = " AND ".join(f"({quoted(sql, quote)})" for sql in self.where) or "1 = 1"
        return f"(SELECT {by}, {sums} FROM (SELECT {', '.join(columns)} FROM {table} WHERE {where}) events GROUP BY {by}) counts"


def quoted(sql: str, quote: Callable[[str], str]) -> str:
    """The expression with its columns quoted."""

    class Columns(dict):
        def __missing__(self, name: str) -> str:
            return quote(name)

    return sql.format_map(Columns())
