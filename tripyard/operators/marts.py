"""Reporting marts aggregated from the trip fact.

All marts are grouped aggregates: Spark computes partial aggregates in every
task before the shuffle, so a hot pickup zone costs one row per task, not one
row per trip. Means are the exact decimal sum divided by the non-NULL count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import month_bucket, vendor_label
from tripyard.operators.joins import broadcast_if_small
from tripyard.schemas import MONEY_TOTAL, MONTHLY_GRAIN, MONTHLY_REVENUE_COLUMNS


def total(col: str) -> Column:
    """Sum as decimal(38,3), NULLs skipped."""
    return F.sum(F.col(col)).cast(MONEY_TOTAL)


def mean(col: str) -> Column:
    """Exact sum divided by the non-NULL count, as double; NULL when nothing to average."""
    return F.try_divide(F.sum(F.col(col)).cast("double"), F.count(F.col(col)))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Trips, charge totals and averages per month, pickup zone and service.

    No date filter: junk-year pickups form their own months, and NULL keys
    form their own groups. ehail_fee is not aggregated.
    """
    grouped = fact.groupBy(
        month_bucket(F.col("pickup_datetime")).alias("revenue_month"),
        "pickup_location_id",
        "pickup_zone",
        "pickup_borough",
        "taxi_type",
    ).agg(
        F.count(F.col("trip_id")).alias("total_trips"),
        total("total_amount").alias("total_revenue"),
        total("fare_amount").alias("total_fare_amount"),
        total("extra").alias("total_extra"),
        total("mta_tax").alias("total_mta_tax"),
        total("tip_amount").alias("total_tip_amount"),
        total("tolls_amount").alias("total_tolls_amount"),
        total("improvement_surcharge").alias("total_improvement_surcharge"),
        mean("total_amount").alias("avg_revenue_per_trip"),
        mean("fare_amount").alias("avg_fare_amount"),
        mean("tip_amount").alias("avg_tip_amount"),
        mean("trip_distance").alias("avg_trip_distance"),
        mean("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        mean("passenger_count").alias("avg_passenger_count"),
        total("trip_distance").alias("total_distance"),
        F.sum(F.col("passenger_count")).cast("bigint").alias("total_passengers"),
    )
    return grouped.select(*[name for name, _ in MONTHLY_REVENUE_COLUMNS])


def monthly_grain_check(monthly: DataFrame) -> DataFrame:
    """Grain keys of the monthly mart that occur more than once; empty when correct."""
    return (
        monthly.groupBy(*MONTHLY_GRAIN)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .orderBy(F.desc("n"))
    )


def borough_monthly_revenue(monthly: DataFrame) -> DataFrame:
    """The monthly mart rolled up to pickup borough per service and month."""
    return (
        monthly.groupBy("revenue_month", "taxi_type", "pickup_borough")
        .agg(
            F.sum("total_trips").cast("bigint").alias("total_trips"),
            F.sum("total_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
        )
        .withColumn(
            "avg_revenue_per_trip",
            F.try_divide(F.col("total_revenue").cast("double"), F.col("total_trips")),
        )
    )


def payment_mix_by_month(fact: DataFrame) -> DataFrame:
    """Trips and revenue per payment description, service and month, with each share.

    The share divides by the month's and service's trips using a window over
    the already aggregated rows, which are few.
    """
    grouped = fact.groupBy(
        month_bucket(F.col("pickup_datetime")).alias("month"),
        "taxi_type",
        "payment_type_description",
    ).agg(F.count(F.lit(1)).alias("trips"), total("total_amount").alias("revenue"))
    per_month = Window.partitionBy("month", "taxi_type")
    return grouped.withColumn(
        "trip_share", F.col("trips").cast("double") / F.sum("trips").over(per_month)
    )


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    """Trips and revenue between each pickup and dropoff zone per service and month.

    Zone names depend on the zone ids alone (ids are unique in the lookup), so
    grouping by them too changes no group.
    """
    return fact.groupBy(
        month_bucket(F.col("pickup_datetime")).alias("revenue_month"),
        "taxi_type",
        "pickup_location_id",
        "dropoff_location_id",
        "pickup_zone",
        "dropoff_zone",
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        total("total_amount").alias("total_revenue"),
        mean("trip_distance").alias("avg_trip_distance"),
    ).select(
        "revenue_month", "taxi_type", "pickup_location_id", "dropoff_location_id",
        "pickup_zone", "dropoff_zone", "trips", "total_revenue", "avg_trip_distance",
    )


def monthly_service_summary(fact: DataFrame, staged_fhv: DataFrame) -> DataFrame:
    """Monthly trips of green, yellow and for-hire side by side, with taxi revenue."""
    taxi = fact.groupBy(
        month_bucket(F.col("pickup_datetime")).alias("month"), "taxi_type"
    ).agg(F.count(F.lit(1)).alias("trips"), total("total_amount").alias("revenue"))
    fhv = staged_fhv.groupBy(
        month_bucket(F.col("pickup_datetime")).alias("month"), "taxi_type"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.lit(None).cast(MONEY_TOTAL).alias("revenue"),
    )
    return taxi.unionByName(fhv)


def union_mode_revenue_diff(by_name: DataFrame, positional: DataFrame) -> DataFrame:
    """Monthly revenue of each service under both unions, and the difference.

    Both unions are tagged and aggregated in one grouped pass, so the
    comparison needs no join.
    """
    tagged = by_name.select(
        "pickup_datetime", "taxi_type", "total_amount", F.lit(True).alias("_by_name")
    ).unionByName(
        positional.select(
            "pickup_datetime", "taxi_type", "total_amount", F.lit(False).alias("_by_name")
        )
    )
    return (
        tagged.groupBy(month_bucket(F.col("pickup_datetime")).alias("month"), "taxi_type")
        .agg(
            F.sum(F.when(F.col("_by_name"), F.col("total_amount"))).cast(MONEY_TOTAL).alias("revenue_by_name"),
            F.sum(F.when(~F.col("_by_name"), F.col("total_amount"))).cast(MONEY_TOTAL).alias("revenue_positional"),
        )
        .withColumn(
            "difference",
            (F.col("revenue_by_name") - F.col("revenue_positional")).cast(MONEY_TOTAL),
        )
    )


def zone_hourly_pickups(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone, service and hour of the day (0 to 23).

    A demand profile for dispatch planning: the hour is read from the zone-free
    pickup clock. Zone names come with the fact and depend on the id alone.
    """
    return fact.groupBy(
        "taxi_type", "pickup_location_id", "pickup_zone",
        F.hour("pickup_datetime").alias("pickup_hour"),
    ).agg(F.count(F.lit(1)).alias("trips"), total("total_amount").alias("total_revenue"))


def monthly_revenue_schema():
    """The declared StructType of the monthly revenue mart."""
    from tripyard.schemas import struct

    return struct(MONTHLY_REVENUE_COLUMNS)


def airport_trip_revenue(fact: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Trips that start or end at an airport, and their revenue, per pickup month and service."""
    airports = broadcast_if_small(zone_lookup.where(F.col("service_zone") == "Airports").select(
        F.col("LocationID").alias("_airport")).distinct())
    at_airport = (F.col("pickup_location_id") == F.col("_airport")) | (F.col("dropoff_location_id") == F.col("_airport"))
    return (
        fact.join(airports, at_airport, "left_semi")
        .groupBy(month_bucket(F.col("pickup_datetime")).alias("month"), "taxi_type")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast("decimal(38,3)").alias("revenue"))
    )


def vendor_monthly_share(fact: DataFrame) -> DataFrame:
    """Each vendor's trips and its share of all trips of the month and service; unknown vendors share a NULL name."""
    per_vendor = fact.groupBy(
        month_bucket(F.col("pickup_datetime")).alias("month"), "taxi_type",
        vendor_label(F.col("vendor_id")).alias("vendor_name"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    together = F.sum("trips").over(Window.partitionBy("month", "taxi_type"))
    return per_vendor.withColumn("trip_share", F.col("trips").cast("double") / together)


def revenue_year_over_year(mart: DataFrame, before: int = 2019, after: int = 2020) -> DataFrame:
    """Trips and revenue of each pickup zone and calendar month in two years, side by side, with the change.

    A year without trips counts as 0, so zones that lost or gained all their
    trips stay visible; the ratio is NULL where there was no revenue before.
    """
    year = F.year("revenue_month")

    def of(which: int, column: str, dtype: str) -> Column:
        return F.coalesce(F.sum(F.when(year == which, F.col(column))), F.lit(0)).cast(dtype)

    money = "decimal(38,3)"
    change = F.col(f"revenue_{after}") - F.col(f"revenue_{before}")
    return (
        mart.where(year.isin(before, after))
        .groupBy("taxi_type", "pickup_location_id", F.month("revenue_month").alias("month"))
        .agg(
            F.max("pickup_zone").alias("pickup_zone"),
            *[of(y, "total_trips", "bigint").alias(f"trips_{y}") for y in (before, after)],
            *[of(y, "total_revenue", money).alias(f"revenue_{y}") for y in (before, after)],
        )
        .withColumn("revenue_change", change.cast(money))
        .withColumn("change_ratio", F.when(F.col(f"revenue_{before}") != 0,
                                           F.col("revenue_change").cast("double") / F.col(f"revenue_{before}").cast("double")))
    )
