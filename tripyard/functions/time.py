"""Calendar arithmetic on zone-free timestamps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(text: str) -> Column:
    """A zone-free timestamp literal from 'YYYY-MM-DD[ HH:MM:SS]' text."""
    return F.lit(text).cast("timestamp_ntz")


def minute_index(ts: Column) -> Column:
    """Whole minutes from 1970-01-01 00:00 to the start of the timestamp's minute.

    Computed from the calendar day, hour and minute of the clock value, so no
    time zone or daylight-saving rule takes part.
    """
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(1440)
        + F.hour(ts) * F.lit(60)
        + F.minute(ts)
    )


def trip_duration_minutes(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from start to end: 10:00:59 to 10:01:01 is 1.

    May be zero or negative; NULL when either time is NULL.
    """
    return (minute_index(end) - minute_index(start)).cast("bigint")


def month_bucket(ts: Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def year_bounds(year: int) -> tuple[date, date]:
    """Half-open date range [Jan 1 of year, Jan 1 of the next year).

    Filtering a stored column on a range, rather than on year(col), lets the
    predicate reach the Parquet scan.
    """
    return date(year, 1, 1), date(year + 1, 1, 1)
