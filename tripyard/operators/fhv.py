"""For-hire dispatch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import month_bucket, ntz
from tripyard.operators.joins import broadcast_if_small


def base_key(col) -> F.Column:
    """A dispatching base licence compared loosely: blanks trimmed, upper case."""
    return F.upper(F.trim(col))


def fhv_monthly_trips_by_base(staged_fhv: DataFrame) -> DataFrame:
    """Trips per base and pickup month, with shared rides and trips with a known zone.

    A base dispatching a tenth of all trips is pre-aggregated in every task
    before the shuffle.
    """
    return staged_fhv.groupBy(
        month_bucket(F.col("pickup_datetime")).alias("month"),
        base_key(F.col("dispatching_base_num")).alias("base"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("sr_flag") == "1").alias("shared_trips"),
        F.count(F.col("pickup_location_id")).alias("trips_with_pickup_zone"),
    )


def fhv_zone_volume(staged_fhv: DataFrame, zone_lookup: DataFrame,
                    start: str = "2019-01-01", end: str = "2020-01-01") -> DataFrame:
    """For-hire pickups per pickup zone in [start, end), with zone names.

    Trips are counted first and the counts, one per zone, are labelled after.
    """
    counts = (
        staged_fhv.where((F.col("pickup_datetime") >= ntz(start)) & (F.col("pickup_datetime") < ntz(end)))
        .groupBy("pickup_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    zones = broadcast_if_small(
        zone_lookup.select(F.col("LocationID").cast("int").alias("_id"),
                           F.col("Borough").alias("borough"), F.col("Zone").alias("zone"))
    )
    return counts.join(zones, F.col("pickup_location_id") == F.col("_id"), "left").select(
        "pickup_location_id", "borough", "zone", "trips"
    )
