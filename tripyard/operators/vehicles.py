"""Idle time of vehicles, from a trip log that names them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import trip_duration_minutes


def busy_spells(trips: DataFrame, *buckets: str) -> DataFrame:
    """(vehicle_id, busy_from, busy_to): overlapping, nested and touching spells of a vehicle, and bucket, joined."""
    by_start = Window.partitionBy("vehicle_id", *buckets).orderBy("busy_from", "busy_to")
    before = F.max("busy_to").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opened = trips.withColumn("opens", F.when(before >= F.col("busy_from"), 0).otherwise(1))
    numbered = opened.withColumn("spell", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("vehicle_id", *buckets, "spell").agg(
        F.min("busy_from").alias("busy_from"), F.max("busy_to").alias("busy_to")).select("vehicle_id", "busy_from", "busy_to")


def shift_gaps(trips: DataFrame, shift_hours: int = 4) -> DataFrame:
    """One row per gap between a vehicle's trips; gaps of `shift_hours` or more end a shift.

    A trip keeps its vehicle busy from pickup to dropoff, both included; rows
    without a vehicle or a time, or with a dropoff before the pickup, are
    ignored. Trips are first joined into spells within each day, so that a
    licence shared by a whole fleet is spread over many tasks, and only the
    spells of all days meet in one window.
    """
    usable = trips.where("vehicle_id is not null and dropoff_datetime >= pickup_datetime").select(
        "vehicle_id", F.col("pickup_datetime").alias("busy_from"), F.col("dropoff_datetime").alias("busy_to"))
    daily = busy_spells(usable.groupBy("vehicle_id", "busy_from").agg(F.max("busy_to").alias("busy_to"))
                        .withColumn("day", F.to_date("busy_from")), "day")
    by_time = Window.partitionBy("vehicle_id").orderBy("busy_from")
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    gaps = daily.select("vehicle_id", F.max("busy_to").over(before).alias("idle_from"), F.col("busy_from").alias("idle_to"))
    ends = F.col("idle_to") >= F.col("idle_from") + F.expr(f"interval {shift_hours} hours")
    return gaps.where("idle_from < idle_to").select(
        "vehicle_id", "idle_from", "idle_to", trip_duration_minutes(F.col("idle_from"), F.col("idle_to")).alias("idle_minutes"),
        ends.alias("ends_shift")).withColumn(
        "shift_no", 1 + F.coalesce(F.sum(F.col("ends_shift").cast("bigint")).over(
            Window.partitionBy("vehicle_id").orderBy("idle_from").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
