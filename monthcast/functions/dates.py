"""Month arithmetic on columns and on plain Python dates.

Every column helper is a built-in Spark expression, so it stays inside
whole-stage code generation and folds to a constant when given literals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(c: ColumnOrName) -> Column:
    """Calendar day of a date or a time-zone-free timestamp."""
    return F.to_date(_col(c))


def month_sequence(start: Column, stop: Column, step_months: int = 1) -> Column:
    """Array of month starts from ``start`` to ``stop`` inclusive.

    ``sequence`` raises on reversed bounds, so an empty range yields NULL,
    which ``explode`` turns into no rows.
    """
    return F.when(
        start <= stop,
        F.sequence(start, stop, F.expr(f"INTERVAL {int(step_months)} MONTH")),
    )


def format_iso_date(c: ColumnOrName) -> Column:
    """Formats a date as ``yyyy-MM-dd``."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def timestamp_literal(text: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A time-zone-free timestamp constant parsed from text.

    ``dd-MMM-yyyy HH:mm:ss`` accepts literals such as ``01-JUN-2022 23:59:59``.
    Bad input raises under ANSI mode rather than silently becoming NULL.
    """
    return F.to_timestamp_ntz(F.lit(text), F.lit(fmt))


# Plain-date helpers for run parameters (evaluated once, on the driver).


def first_of_month(d: date) -> date:
    """The first day of the month of ``d``."""
    return d.replace(day=1)


def add_months(d: date, months: int) -> date:
    """Adds whole months to a first-of-month date."""
    index = d.year * 12 + (d.month - 1) + months
    return date(index // 12, index % 12 + 1, 1)
