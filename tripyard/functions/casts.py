"""Typed casts used when staging raw feeds."""

from __future__ import annotations

from pyspark.sql import Column

from tripyard.schemas import MONEY


def to_money(col: Column) -> Column:
    """Dollars as decimal(18,3), rounded half up to three places.

    Spelled out in full: a bare decimal in Spark means decimal(10,0) and
    would drop the cents.
    """
    return col.cast(MONEY)


def to_int(col: Column) -> Column:
    """A whole number as int."""
    return col.cast("int")
