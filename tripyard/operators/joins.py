"""Join helpers: checked broadcasts and NULL-safe key matching."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup shipped whole to every task. Zone and payment lookups hold
# a few hundred rows; a lookup grown past this joins by shuffle instead.
LOOKUP_MAX_ROWS = 100_000
# Places of the filter that tells rows with exceptional keys from others: up to
# 16 MB for each task, good for some ten million keys.
FILTER_BITS = 1 << 26


def broadcast_if_small(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """The lookup marked for broadcast only when it holds at most max_rows rows.

    The size is counted, not assumed: a lookup above the bound is returned
    unmarked and Spark joins it by shuffle.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def split_by_keys(rows: DataFrame, keys: DataFrame, columns: list[str],
                  bits: int = FILTER_BITS) -> tuple[DataFrame, DataFrame]:
    """(rows that may hold one of the keys, rows that surely hold none), without a shuffle of rows.

    A hash of each key sets one of `bits` bits; the bits go to every task, at
    most 16 bytes for each 64 of them. Rows of equal key values always land on
    the same side, so a rule that judges whole keys can treat the first side
    alone. With very many keys more rows land there, and nothing is lost.
    """
    place = F.pmod(F.xxhash64(*columns), F.lit(bits))
    words = keys.select(place.alias("__place")).groupBy(F.expr("shiftright(__place, 6)").alias("__word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(__place & 63))")).alias("__mask"))
    looked = rows.withColumn("__place", place).join(F.broadcast(words), F.expr("shiftright(__place, 6)") == F.col("__word"), "left")
    held = F.coalesce(F.expr("__mask & shiftleft(1L, int(__place & 63)) != 0"), F.lit(False))
    return looked.where(held).select(*rows.columns), looked.where(~held).select(*rows.columns)


def without_keys(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose key is not among keys, NULL equal to NULL; whole rows are shuffled only where the filters are unsure."""
    named = prefixed(keys.select(*columns), columns, "_key_")
    near, apart = split_by_keys(rows, keys, columns)
    # Keys that merely share a place with one of keys: found from the key columns alone.
    unmatched = near.select(*columns).distinct().join(named, null_safe_match(columns, "_key_"), "left_anti")
    unsure, _ = split_by_keys(near, unmatched, columns)
    return apart.unionByName(unsure.join(named, null_safe_match(columns, "_key_"), "left_anti"))


def prefixed(df: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    """Rename the listed columns with a prefix, keeping the others as they are."""
    return df.select(
        *[F.col(c).alias(prefix + c) if c in columns else F.col(c) for c in df.columns]
    )


def null_safe_match(columns: list[str], prefix: str) -> Column:
    """Condition matching each column to its prefixed twin, NULL equal to NULL."""
    return reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.col(prefix + c)) for c in columns],
    )


def plain_match(columns: list[str], prefix: str) -> Column:
    """Condition matching each column to its prefixed twin; NULL matches nothing."""
    return reduce(lambda a, b: a & b, [F.col(c) == F.col(prefix + c) for c in columns])


def all_not_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
