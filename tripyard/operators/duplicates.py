"""Duplicate investigation: repeated keys, repeated content, and their rows.

Counting is a grouped aggregate with map-side pre-aggregation, so a key
repeated millions of times costs one partial row per task. Where rows of the
top groups are fetched back, the chosen keys are bounded by the report size
and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import row_fingerprint
from tripyard.operators.joins import plain_match, prefixed
from tripyard.schemas import DUPLICATE_KEY, FINGERPRINT_COLUMNS

_K = "_key_"


def with_fingerprint(trips: DataFrame) -> DataFrame:
    """row_hash first, then the row: MD5 of the eleven content columns, no separator."""
    return trips.select(
        row_fingerprint(trips.schema, FINGERPRINT_COLUMNS).alias("row_hash"), *trips.columns
    )


def duplicate_groups(trips: DataFrame, key: list[str] = DUPLICATE_KEY) -> DataFrame:
    """Key values held by more than one row, with cnt; NULLs group together."""
    return (
        trips.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


def surplus_duplicate_count(trips: DataFrame, key: list[str] = DUPLICATE_KEY) -> DataFrame:
    """Sum of (cnt - 1) over repeated keys; NULL, not 0, when nothing repeats."""
    return duplicate_groups(trips, key).agg(
        F.sum(F.col("cnt") - 1).cast("bigint").alias("total_duplicate_rows")
    )


def duplicate_rows_sample(trips: DataFrame, n: int = 20,
                          key: list[str] = DUPLICATE_KEY) -> DataFrame:
    """Full rows of n repeated key values, ordered by the key.

    The first n groups in key order are chosen; rows are matched by plain
    equality, so a chosen group with a NULL key value returns no rows.
    """
    order = [F.asc_nulls_last(c) for c in key]
    chosen = duplicate_groups(trips, key).orderBy(*order).limit(n).select(*key)
    # At most n keys: a bounded broadcast.
    picked = F.broadcast(prefixed(chosen, key, _K))
    return trips.join(picked, plain_match(key, _K), "left_semi").orderBy(*order)


def top_repeated(table: DataFrame, column: str, k: int) -> DataFrame:
    """The k values of a column held by the most rows (more than one), with cnt."""
    return (
        table.groupBy(column)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
        .orderBy(F.desc("cnt"), F.asc_nulls_last(column))
        .limit(k)
    )


def top_duplicate_ids(fact: DataFrame, k: int = 50) -> DataFrame:
    """The k most repeated trip ids of the fact."""
    return top_repeated(fact, "trip_id", k).select("trip_id", "cnt")


def top_duplicate_fingerprints(fact: DataFrame, k: int = 50) -> DataFrame:
    """The k most repeated content fingerprints of the fact."""
    hashed = fact.select(row_fingerprint(fact.schema, FINGERPRINT_COLUMNS).alias("row_hash"))
    return top_repeated(hashed, "row_hash", k).select("row_hash", "cnt")


def duplicate_id_details(fact: DataFrame, n: int = 20) -> DataFrame:
    """Fact rows of the n most repeated trip ids, with the repeat count."""
    # At most n ids: a bounded broadcast.
    top = F.broadcast(top_repeated(fact, "trip_id", n))
    return (
        fact.join(top, "trip_id", "inner")
        .select(
            "cnt", "trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime",
            "pickup_location_id", "dropoff_location_id", "passenger_count",
            "trip_distance", "total_amount", "payment_type",
        )
        .orderBy(F.desc("cnt"), F.asc("trip_id"), F.asc_nulls_last("pickup_datetime"))
    )


def trip_lookup(fact: DataFrame, trip_id: str) -> DataFrame:
    """Every fact row of one trip id (32 hex digits), by total_amount descending then pickup time."""
    return fact.where(F.col("trip_id") == F.lit(trip_id)).orderBy(
        F.desc_nulls_last("total_amount"), F.asc_nulls_last("pickup_datetime"))


def fingerprint_lookup(hashed: DataFrame, row_hash: str) -> DataFrame:
    """Rows of a table with fingerprints that carry one of them, by pickup time."""
    return hashed.where(F.col("row_hash") == F.lit(row_hash)).orderBy(F.asc_nulls_last("pickup_datetime"))


def most_repeated(table: DataFrame, column: str) -> DataFrame:
    """One-row DataFrame: the value held by the most rows, the smallest on ties."""
    return (
        table.groupBy(column)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc_nulls_last(column))
        .limit(1)
        .select(column)
    )
