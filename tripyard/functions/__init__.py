"""Column expressions shared by the warehouse models.

Each function maps columns to a column and stays inside Spark's built-in
expressions, so it runs in whole-stage generated code with no Python per row.
"""

from tripyard.functions.keys import row_fingerprint, surrogate_key, timestamp_text
from tripyard.functions.labels import normalize_label, vendor_label
from tripyard.functions.time import (
    minute_index,
    month_bucket,
    ntz,
    trip_duration_minutes,
    year_bounds,
)
from tripyard.functions.casts import to_int, to_money

__all__ = [
    "minute_index",
    "month_bucket",
    "normalize_label",
    "ntz",
    "row_fingerprint",
    "surrogate_key",
    "timestamp_text",
    "to_int",
    "to_money",
    "trip_duration_minutes",
    "vendor_label",
    "year_bounds",
]
