"""Cleaning: remove reversed charges and keep the earliest dropoff per trip.

A trip's identity is (vendor, pickup time, pickup zone, service). Meter feeds
repeat trips: a reversal repeats a trip with negated charges, and a resent
record repeats it with a later dropoff. Cleaning judges each identity over all
of its rows, whichever monthly file they came in.

A grouped aggregate, which every task begins before the shuffle, finds the few
identities that need a decision: those with charges and reversals, and those
whose dropoffs differ. Only they are joined back to the rows. The aggregate
groups on the identity as it is and the join compares it NULL-safely, so both
sides of the join get a shuffle of their own and adaptive execution can split
the rows of a hot identity between tasks.

That join shuffles whole rows once the exceptions are too many to broadcast.
For large feeds (`large=True`) a filter of exceptional keys, small enough for
every task, first parts the rows: the rule then runs on those that may be
exceptional, a few in a hundred, and all others stay where they were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import month_bucket, surrogate_key
from tripyard.operators.dimensions import payment_enrich
from tripyard.operators.joins import all_not_null, null_safe_match, prefixed, split_by_keys
from tripyard.schemas import CLEAN_NAMES, IDENTITY_KEY, VOID_KEY

_K = "_key_"

def _sign_flags(fare: Column) -> list[Column]:
    """0/1 flags for a positive and a negative fare; zero and NULL set neither."""
    return [
        F.max(F.when(fare > 0, 1).otherwise(0)).alias("has_positive"),
        F.max(F.when(fare < 0, 1).otherwise(0)).alias("has_negative"),
    ]


def _is_voided() -> Column:
    return (F.col("has_positive") == 1) & (F.col("has_negative") == 1)


def identity_stats(trips: DataFrame) -> DataFrame:
    """Per identity: fare sign flags, smallest non-NULL dropoff and row count."""
    return trips.groupBy(*IDENTITY_KEY).agg(
        *_sign_flags(F.col("fare_amount")),
        F.min("dropoff_datetime").alias("keep_dropoff_datetime"),
        F.count(F.lit(1)).alias("rows"),
    )


def fare_sign_profile(trips: DataFrame) -> DataFrame:
    """One row per identity with has_positive and has_negative as 0/1 flags."""
    return trips.groupBy(*IDENTITY_KEY).agg(*_sign_flags(F.col("fare_amount")))


def _voided_identities(trips: DataFrame) -> DataFrame:
    return prefixed(fare_sign_profile(trips).where(_is_voided()).select(*IDENTITY_KEY), IDENTITY_KEY, _K)


def drop_voided_trips(trips: DataFrame, large: bool = False) -> DataFrame:
    """All rows of identities that do not hold both a positive and a negative fare.

    Judged by sign only: fares +10, -10 and +12 all go; a lone -10 stays.
    """
    if large:
        suspects, others = split_by_keys(trips, fare_sign_profile(trips).where(_is_voided()), IDENTITY_KEY)
        return drop_voided_trips(suspects).unionByName(others)
    return trips.join(_voided_identities(trips), null_safe_match(IDENTITY_KEY, _K), "left_anti")


def earliest_dropoff(trips: DataFrame) -> DataFrame:
    """Smallest non-NULL dropoff of each identity that is not voided."""
    return (
        identity_stats(trips)
        .where(~_is_voided())
        .select(*IDENTITY_KEY, "keep_dropoff_datetime")
    )


def _undecided(trips: DataFrame) -> DataFrame:
    """Identities that need a decision, with _keep, the dropoff whose rows stay (NULL if voided)."""
    dropoff = F.col("dropoff_datetime")
    return (
        trips.groupBy(*IDENTITY_KEY)
        .agg(*_sign_flags(F.col("fare_amount")), F.min(dropoff).alias("_earliest"), F.max(dropoff).alias("_latest"))
        .where(_is_voided() | (F.col("_earliest") < F.col("_latest")))
        .select(*IDENTITY_KEY, F.when(~_is_voided(), F.col("_earliest")).alias("_keep"), F.lit(True).alias("_special"))
    )


def keep_earliest_dropoff(trips: DataFrame, large: bool = False) -> DataFrame:
    """Rows of non-voided identities whose dropoff equals the identity's earliest.

    Ties all stay, exact copies included; rows with a NULL dropoff never stay,
    so an identity whose dropoffs are all NULL disappears. Identities that are
    not voided and have one dropoff throughout need no look-up.
    """
    dropoff = F.col("dropoff_datetime")
    if large:
        # An identity of one row needs no decision; hashes alone are shuffled to find the others.
        marked = trips.withColumn("_hash", F.xxhash64(*IDENTITY_KEY))
        repeated = marked.groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1")
        suspects, others = (side.select(*trips.columns) for side in split_by_keys(marked, repeated, ["_hash"]))
        return keep_earliest_dropoff(suspects).unionByName(others.where(dropoff.isNotNull()))
    return (
        trips.join(prefixed(_undecided(trips), IDENTITY_KEY, _K), null_safe_match(IDENTITY_KEY, _K), "left")
        .where(dropoff.isNotNull() & (F.col("_special").isNull() | (dropoff == F.col("_keep"))))
        .select(*trips.columns)
    )


def flag_voided_trips(trips: DataFrame, large: bool = False) -> DataFrame:
    """Every row with is_void: both fare signs within its seven-column group.

    The group leaves the service out and compares by plain equality, so a row
    with a NULL in any of the seven columns gets a NULL flag.
    """
    voided = (
        trips.where(all_not_null(VOID_KEY))
        .groupBy(*VOID_KEY)
        .agg(*_sign_flags(F.col("fare_amount")))
        .where(_is_voided())
        .select(*VOID_KEY, F.lit(True).alias("_void"))
    )
    if large:
        suspects, others = split_by_keys(trips, voided, VOID_KEY)
        unflagged = F.when(all_not_null(VOID_KEY), F.lit(False)).alias("is_void")
        return flag_voided_trips(suspects).unionByName(others.select("*", unflagged))
    flagged = trips.join(prefixed(voided, VOID_KEY, _K), null_safe_match(VOID_KEY, _K), "left")
    return flagged.select(
        *[F.col(c) for c in trips.columns],
        F.when(all_not_null(VOID_KEY), F.coalesce(F.col("_void"), F.lit(False))).alias("is_void"),
    )


def add_trip_id(trips: DataFrame) -> DataFrame:
    """Prepend trip_id, the MD5 key of the trip identity."""
    return trips.select(surrogate_key(trips.schema, IDENTITY_KEY).alias("trip_id"), *trips.columns)


def clean_trips(trips: DataFrame, payments: DataFrame, large: bool = False) -> DataFrame:
    """Cleaned trips: no reversals, earliest dropoff per identity, payment label, trip id.

    Reversals are removed before the earliest dropoff is chosen; the other
    order would let a reversal with a later dropoff hide behind its original.
    """
    return label_trips(keep_earliest_dropoff(trips, large), payments)


def label_trips(kept: DataFrame, payments: DataFrame) -> DataFrame:
    """Trips that cleaning keeps, with payment label and trip id."""
    return add_trip_id(payment_enrich(kept, payments)).select(*CLEAN_NAMES)


def strict_dedup(table: DataFrame, key: str = "trip_id") -> DataFrame:
    """Exactly one row per key, the first by all remaining columns ascending.

    Only keys are shuffled to find those that repeat; their rows alone are then
    sorted, with a partial group limit before the shuffle, so that each task
    forwards at most one row per key however hot it is.
    """
    repeated = table.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    suspects, others = split_by_keys(table, repeated, [key])
    rest = [c for c in table.columns if c != key]
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in rest])
    first = suspects.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")
    return others.unionByName(first)


def void_rate_by_month(trips: DataFrame) -> DataFrame:
    """Per pickup month and service: rows, rows removed as voided, and their share.

    Month and service are parts of the identity, so the per-identity aggregate
    rolls up directly, with no join back to the rows.
    """
    return (
        identity_stats(trips)
        .groupBy(month_bucket(F.col("pickup_datetime")).alias("month"), "taxi_type")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.when(_is_voided(), F.col("rows")).otherwise(0)).alias("void_rows"),
        )
        .select(
            "month",
            "taxi_type",
            "rows",
            "void_rows",
            (F.col("void_rows").cast("double") / F.col("rows")).alias("void_share"),
        )
    )


def voided_trip_balance(trips: DataFrame) -> DataFrame:
    """Per voided identity: its rows, charges and reversals, and the money that its removal discards."""
    fare, total = F.col("fare_amount"), F.col("total_amount")
    return (
        trips.groupBy(*IDENTITY_KEY)
        .agg(
            F.count(F.lit(1)).alias("trip_rows"),
            F.count_if(fare > 0).alias("charge_rows"),
            F.count_if(fare < 0).alias("reversal_rows"),
            F.sum(fare).cast("decimal(38,3)").alias("net_fare"),
            F.sum(total).cast("decimal(38,3)").alias("net_total"),
        )
        .where((F.col("charge_rows") > 0) & (F.col("reversal_rows") > 0))
        .select("vendor_id", "pickup_datetime", "pickup_location_id", "taxi_type", "trip_rows", "charge_rows",
                "reversal_rows", "net_fare", "net_total")
    )


def cleaning_counts(trips: DataFrame) -> DataFrame:
    """Per service: staged rows, rows left after void removal, clean rows and distinct trips, from one aggregate."""
    dropoffs = trips.groupBy(*IDENTITY_KEY, "dropoff_datetime").agg(
        *_sign_flags(F.col("fare_amount")), F.count(F.lit(1)).alias("n"))
    first = F.min(F.when(F.col("dropoff_datetime").isNotNull(), F.struct("dropoff_datetime", "n")))
    identities = dropoffs.groupBy(*IDENTITY_KEY).agg(
        F.max("has_positive").alias("has_positive"), F.max("has_negative").alias("has_negative"),
        F.sum("n").alias("n"), first["n"].alias("clean"))
    kept = ~_is_voided()
    return identities.groupBy("taxi_type").agg(
        F.sum("n").alias("staged_rows"),
        F.sum(F.when(kept, F.col("n"))).alias("after_void_rows"),
        F.sum(F.when(kept, F.col("clean"))).alias("clean_rows"),
        F.count_if(kept & F.col("clean").isNotNull()).alias("distinct_trips"),
    )


def lone_reversals(trips: DataFrame) -> DataFrame:
    """Per pickup month and service: negative-fare rows that cleaning keeps.

    A reversal normally shares its identity with the positive original and
    both vanish. A negative fare whose identity holds no positive fare has no
    twin to cancel, so it stays in the clean trips and lowers revenue, unless
    it goes for a later or missing dropoff.
    """
    return (
        keep_earliest_dropoff(trips)
        .where(F.col("fare_amount") < 0)
        .groupBy(month_bucket(F.col("pickup_datetime")).alias("month"), "taxi_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("fare_amount").cast("decimal(38,3)").alias("fare_amount"),
            F.sum("total_amount").cast("decimal(38,3)").alias("total_amount"),
        )
    )
