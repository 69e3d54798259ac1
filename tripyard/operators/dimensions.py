"""Dimensions of the star schema and the joins that label trips with them.

Zone and payment lookups are small, fixed code lists. They are broadcast to
every task after their size is counted (see `broadcast_if_small`), so
labelling a trip never shuffles the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import trip_duration_minutes, vendor_label
from tripyard.operators.joins import broadcast_if_small
from tripyard.schemas import FACT_NAMES


def dim_zones(zone_lookup: DataFrame) -> DataFrame:
    """Zone dimension: one row per zone; 'NA', 'N/A', 'NV' stay text."""
    return zone_lookup.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


def dim_payment_type(payment_lookup: DataFrame) -> DataFrame:
    """Payment type dimension: code and description; 0 and 5 both read 'Unknown'."""
    return payment_lookup.select(
        F.col("payment_type").cast("int").alias("payment_type_id"),
        F.col("description").alias("payment_type_description"),
    )


def dim_vendors(trips: DataFrame) -> DataFrame:
    """Vendors seen in the combined trips before cleaning, with their names."""
    return (
        trips.select("vendor_id")
        .where(F.col("vendor_id").isNotNull())
        .distinct()
        .select("vendor_id", vendor_label(F.col("vendor_id")).alias("vendor_name"))
        .orderBy("vendor_id")
    )


def payment_enrich(trips: DataFrame, payment_lookup: DataFrame) -> DataFrame:
    """Payment code with NULL as 0, and its description, 'Unknown' when unmatched."""
    dim = broadcast_if_small(
        dim_payment_type(payment_lookup).select(
            F.col("payment_type_id").alias("_pay_code"), "payment_type_description"
        )
    )
    coded = trips.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    joined = coded.join(dim, F.col("payment_type") == F.col("_pay_code"), "left")
    return joined.select(
        *[F.col(c) for c in coded.columns],
        F.coalesce(F.col("payment_type_description"), F.lit("Unknown")).alias(
            "payment_type_description"
        ),
    )


def zone_enrich(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Pickup and dropoff borough and zone names; NULL for a NULL or unknown id.

    Zone ids are unique in the lookup, so rows are never dropped or repeated.
    """
    zones = broadcast_if_small(
        zone_lookup.select(F.col("LocationID").cast("int").alias("_id"), "Borough", "Zone")
    )
    pickup = zones.select(
        F.col("_id").alias("_pu_id"),
        F.col("Borough").alias("pickup_borough"),
        F.col("Zone").alias("pickup_zone"),
    )
    dropoff = zones.select(
        F.col("_id").alias("_do_id"),
        F.col("Borough").alias("dropoff_borough"),
        F.col("Zone").alias("dropoff_zone"),
    )
    joined = trips.join(pickup, F.col("pickup_location_id") == F.col("_pu_id"), "left").join(
        dropoff, F.col("dropoff_location_id") == F.col("_do_id"), "left"
    )
    return joined.select(
        *[F.col(c) for c in trips.columns],
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
    )


def fact_trips(clean: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """The trip fact: cleaned trips with zone names and duration in minutes.

    One row per cleaned row; trip_id still repeats where cleaning kept ties.
    """
    enriched = zone_enrich(clean, zone_lookup).withColumn(
        "trip_duration_minutes",
        trip_duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime")),
    )
    return enriched.select(*FACT_NAMES)
