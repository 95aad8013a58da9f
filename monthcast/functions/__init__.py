"""Scalar column functions: dates, keys and safe arithmetic."""

from monthcast.functions.dates import (
    add_months,
    event_date,
    first_of_month,
    format_iso_date,
    month_sequence,
    timestamp_literal,
)
from monthcast.functions.keys import fold_name, pack_keys, series_label, unpack_keys
from monthcast.functions.numeric import truncate_count

__all__ = [
    "add_months",
    "event_date",
    "first_of_month",
    "fold_name",
    "format_iso_date",
    "month_sequence",
    "pack_keys",
    "series_label",
    "timestamp_literal",
    "truncate_count",
    "unpack_keys",
]
