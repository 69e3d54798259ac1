"""Forecast of daily pickups per zone and service."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weeks before the forecast period that it is learned from.
WEEKS = 8
#: Weight of a zone's own weekday against its overall daily mean, in days seen.
PRIOR_DAYS = 30


def forecast_zone_demand(fact: DataFrame, zone_lookup: DataFrame, first: date, days: int,
                         services: tuple[str, ...] = ("green", "yellow")) -> DataFrame:
    """Pickups of each zone and service on `days` days from `first`, and what was forecast for them.

    The forecast is the zone's daily mean over the last weeks before `first`,
    moved towards the mean of the same weekday; days without pickups count as
    0. Zones that had none are forecast 0. Later trips never enter it.
    """
    since, until = first - timedelta(weeks=WEEKS), first + timedelta(days=days)
    trips = fact.where(F.col("pickup_location_id").isNotNull() & F.col("taxi_type").isin(*services)
                       & (F.col("pickup_datetime") >= F.lit(since)) & (F.col("pickup_datetime") < F.lit(until)))
    daily = trips.groupBy("taxi_type", "pickup_location_id", F.to_date("pickup_datetime").alias("day")).agg(
        F.count("*").alias("trips"))
    weekday = F.weekday("day")
    past = daily.where(F.col("day") < F.lit(first)).groupBy("taxi_type", "pickup_location_id").agg(
        F.sum("trips").alias("all"), *[F.sum(F.when(weekday == d, F.col("trips")).otherwise(0)).alias(f"on_{d}") for d in range(7)])
    zones = zone_lookup.where("LocationID is not null").select(F.col("LocationID").cast("int").alias("pickup_location_id")).distinct()
    every = zones.select("pickup_location_id", F.explode(F.array(*[F.lit(s) for s in services])).alias("taxi_type")).select(
        "*", F.explode(F.sequence(F.lit(first), F.lit(until - timedelta(days=1)))).alias("day"))
    own = F.element_at(F.array(*[F.col(f"on_{d}") for d in range(7)]), weekday + 1)
    mean = F.col("all") / (7 * WEEKS)
    return (
        every.join(past, ["taxi_type", "pickup_location_id"], "left")
        .join(daily, ["taxi_type", "pickup_location_id", "day"], "left")
        .select("day", "taxi_type", "pickup_location_id", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
                F.coalesce((own + PRIOR_DAYS * mean) / (WEEKS + PRIOR_DAYS), F.lit(0.0)).cast("double").alias("predicted_trips"))
    )
