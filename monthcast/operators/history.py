"""From events to a clean monthly history.

Only :func:`count_by_month` sees event-sized data: a scan and a partial
aggregate per task, so only (day, key) partial counts cross the shuffle and
meet the calendar. Everything after works on one row per series and month.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions.dates import first_of_month

MONTH = "month_start"
MOY = "moy"


def decode_codes(code: str | Column, mapping: Mapping[str, str], collation: str | None = None) -> Column:
    """Maps codes to labels; any other value (or NULL) gives NULL.

    Codes are compared exactly, as stored. With a ``collation`` such as
    ``'UTF8_LCASE_RTRIM'`` the comparison ignores what that collation
    ignores (case and trailing spaces), for sources that key codes by hand.
    """
    col = F.col(code) if isinstance(code, str) else code
    if collation:
        col = F.collate(col, collation)
    expr = None
    for raw, label in mapping.items():
        expr = F.when(col == F.lit(raw), F.lit(label)) if expr is None else expr.when(col == F.lit(raw), F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def attach_month(
    events: DataFrame,
    event_date: Column,
    calendar: DataFrame | None = None,
    calendar_date: str = "calendar_date",
    calendar_month: str = MONTH,
) -> DataFrame:
    """Adds ``month_start`` for each event by looking its date up in a calendar.

    A NULL date or a date the calendar lacks gives a NULL month (left join).
    The calendar is a bounded reference table (one row per day), so the
    optimizer's size check turns the join into a map-side broadcast lookup.
    Without a calendar the month is the date truncated to its first day.
    """
    if calendar is None:
        return events.withColumn(MONTH, F.trunc(event_date, "month"))
    cal = calendar.select(
        F.col(calendar_date).alias("_cal_date"), F.col(calendar_month).alias(MONTH)
    )
    return (
        events.withColumn("_event_date", event_date)
        .join(cal, F.col("_event_date") == F.col("_cal_date"), "left")
        .drop("_event_date", "_cal_date")
    )


def count_by_month(
    events: DataFrame,
    event_date: Column,
    keys: Sequence[str],
    calendar: DataFrame | None = None,
    name: str = "attendances",
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Counts events per ``month_start`` and key; NULL months and keys form their own groups.

    Events are counted per day first, so the calendar is looked up for a few
    rows per day and key instead of for every event. ``counts`` names several
    counts with their conditions, in place of the single count ``name``.
    """
    conditions = dict(counts or {name: F.lit(True)})
    days = events.groupBy(event_date.alias("_day"), *keys).agg(*(F.count_if(c).alias(n) for n, c in conditions.items()))
    return sum_days_by_month(days, F.col("_day"), keys, calendar, list(conditions))


def sum_days_by_month(
    days: DataFrame, day: Column, keys: Sequence[str], calendar: DataFrame | None, counts: Sequence[str] = ("attendances",)
) -> DataFrame:
    """Daily counts added up per ``month_start`` and key."""
    return attach_month(days, day, calendar).groupBy(MONTH, *keys).agg(*(F.sum(n).cast("long").alias(n) for n in counts))


def monthly_counts(
    events: DataFrame,
    event_date: str | Column,
    keys: Sequence[str],
    calendar: DataFrame | None = None,
    name: str = "attendances",
) -> DataFrame:
    """Events counted per month and key: ``month_start, keys..., <name>``.

    ``event_date`` is a date column (a timestamp is cut to its day); months
    come from ``calendar`` (``calendar_date, month_start``) when given.
    """
    day = F.to_date(F.col(event_date) if isinstance(event_date, str) else event_date)
    return count_by_month(events, day, keys, calendar, name)


def filter_complete_months(df: DataFrame, as_of: date) -> DataFrame:
    """Keeps months strictly before the month of ``as_of``; drops NULL months."""
    cut = first_of_month(as_of)
    return df.filter(F.col(MONTH).isNotNull() & (F.col(MONTH) < F.lit(cut)))


def exclude_years(df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Removes whole calendar years (an abnormal year such as 2020)."""
    years = [int(y) for y in years]
    if not years:
        return df
    return df.filter(~F.year(MONTH).isin(years))


@dataclass(frozen=True)
class MonthWindow:
    """An inclusive run of months to remove for rows whose ``column`` equals ``value``.

    ``where`` adds further ``(column, value)`` equalities that a row must
    also meet (for instance, the section a window belongs to).
    """

    column: str
    value: str
    first_month: date
    last_month: date
    where: tuple[tuple[str, object], ...] = ()

    def matches(self) -> Column:
        # Null-safe: a NULL key never matches, so the row is kept.
        cond = F.col(self.column).eqNullSafe(F.lit(self.value)) & F.col(MONTH).between(
            F.lit(self.first_month), F.lit(self.last_month)
        )
        for col, value in self.where:
            cond = cond & F.col(col).eqNullSafe(F.lit(value))
        return cond


def window_matches(windows: Sequence[MonthWindow]) -> Column:
    """True for rows inside any of the windows."""
    cond = F.lit(False)
    for w in windows:
        cond = cond | w.matches()
    return cond


def exclude_windows(df: DataFrame, windows: Sequence[MonthWindow]) -> DataFrame:
    """Removes rows inside closure or immature-data windows, by one filter predicate."""
    if not windows:
        return df
    return df.filter(~window_matches(windows))


def consolidate_months(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    value_name: str = "attendances",
    constants: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sums sources into one row per series and month and adds ``moy``.

    Rows with a NULL key are dropped. The shuffle is hash-partitioned on the
    series keys alone, so every later per-series step (seasonal profile,
    anchors, windows over the series, growth per series) finds its input
    already co-located and adds no exchange of its own. A series holds at
    most one row per month, so this partitioning cannot skew.

    ``constants`` are key columns with one fixed value (a site label); they
    are added after the shuffle, since the optimizer folds a constant away
    and a partitioning on it would not be recognised downstream.
    """
    df = counts
    for k in keys:
        df = df.filter(F.col(k).isNotNull())
    if keys:
        df = df.repartition(*keys)
    consts = dict(constants or {})
    return (
        df.groupBy(*keys, MONTH)
        .agg(F.sum(value_col).cast("long").alias(value_name))
        .select(
            *keys,
            *[F.lit(v).alias(k) for k, v in consts.items()],
            MONTH,
            F.month(MONTH).alias(MOY),
            value_name,
        )
    )


def tidy_history(
    counts: DataFrame,
    keys: Sequence[str],
    as_of: date,
    value_col: str = "attendances",
    exclude_year_list: Iterable[int] = (2020,),
    windows: Sequence[MonthWindow] = (),
    value_name: str = "attendances",
    constants: Mapping[str, str] | None = None,
) -> DataFrame:
    """Raw monthly counts to a clean history ``keys..., constants..., month_start, moy, value``.

    Drops NULL and incomplete months (the ``as_of`` month and later), the
    excluded years and NULL keys, sums over sources, then removes the given
    windows. Months without events get no row: a missing month is absent,
    never zero.
    """
    df = filter_complete_months(counts, as_of)
    df = exclude_years(df, exclude_year_list)
    hist = consolidate_months(df, keys, value_col, value_name, constants)
    return exclude_windows(hist, windows)


def latest_month(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each group's last month present and the month after it (where its interim would start)."""
    return history.groupBy(*keys).agg(F.max(MONTH).alias("last_month")).withColumn(
        "next_month", F.add_months("last_month", 1)
    )


def sort_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Orders a final output by its series keys and month, for people reading it."""
    order = [*keys, MONTH] if MONTH in df.columns else list(keys)
    return df.orderBy(*order)


def upsert_rows(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` replace stored rows with the same keys; other stored rows stay.

    Both sides are joined on their keys only (an anti join), so the merge
    shuffles each side once by key whatever their sizes.
    """
    kept = stored.join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stacks frames by column name, filling columns a frame lacks with NULL."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
