"""Questions answered from the trip fact and the monthly mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import normalize_label, ntz, year_bounds
from tripyard.operators.marts import monthly_grain_check
from tripyard.schemas import MONEY_TOTAL

# Default period of the service-period questions: green trips of October 2019.
DEFAULT_SERVICE = "green"
DEFAULT_START = "2019-10-01 00:00:00"
DEFAULT_END = "2019-11-01 00:00:00"


def period_predicate(service: str = DEFAULT_SERVICE, start: str = DEFAULT_START,
                     end: str = DEFAULT_END):
    """Service (trimmed, lower-cased) equal to service and pickup in [start, end)."""
    return (
        (normalize_label(F.col("taxi_type")) == service)
        & (F.col("pickup_datetime") >= ntz(start))
        & (F.col("pickup_datetime") < ntz(end))
    )


def service_period_filter(fact: DataFrame, service: str = DEFAULT_SERVICE,
                          start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Fact rows of one service picked up in the half-open range [start, end).

    The time bounds are plain comparisons, so they reach the Parquet scan; the
    service label is compared trimmed and lower-cased.
    """
    return fact.where(period_predicate(service, start, end))


def service_period_trip_count(fact: DataFrame, service: str = DEFAULT_SERVICE,
                              start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Number of fact rows of one service in [start, end); tied rows each count."""
    return service_period_filter(fact, service, start, end).agg(
        F.count(F.lit(1)).alias("total_trips")
    )


def payment_type_trip_count(fact: DataFrame, code: int = 1) -> DataFrame:
    """Number of fact rows paid with one payment code (credit card by default)."""
    return fact.where(F.col("payment_type") == code).agg(F.count(F.lit(1)).alias("count_of_trips"))


def row_count(df: DataFrame, name: str = "count") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def top_zone_from_monthly(monthly: DataFrame, service: str = "green", year: int = 2020,
                          k: int = 1) -> DataFrame:
    """The k pickup zone names with the highest revenue of one service and year.

    Re-aggregates the monthly mart; ids sharing a name merge, and a NULL zone
    is a group that can win. Ties at the cut go to the smaller name.
    """
    first, after = year_bounds(year)
    return (
        monthly.where(
            (F.col("taxi_type") == service)
            & (F.col("revenue_month") >= F.lit(first))
            & (F.col("revenue_month") < F.lit(after))
        )
        .groupBy("pickup_zone")
        .agg(F.sum("total_revenue").cast(MONEY_TOTAL).alias(f"revenue_{year}"))
        .orderBy(F.desc(f"revenue_{year}"), F.asc_nulls_last("pickup_zone"))
        .limit(k)
    )


def top_zone_from_trips(fact: DataFrame, service: str = "green", start: str = "2020-01-01",
                        end: str = "2021-01-01", k: int = 1,
                        column: str = "revenue_2020") -> DataFrame:
    """The k named pickup zones with the highest revenue, straight from the fact."""
    return (
        service_period_filter(fact, service, start, end)
        .where(F.col("pickup_zone").isNotNull())
        .groupBy("pickup_zone")
        .agg(F.sum("total_amount").cast(MONEY_TOTAL).alias(column))
        .orderBy(F.desc(column), F.asc("pickup_zone"))
        .limit(k)
    )


def top_zones_per_service_year(monthly: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-revenue named pickup zones for each service and year.

    The window ranks already aggregated (service, year, zone) rows, a few
    hundred per partition, never trips.
    """
    grouped = (
        monthly.where(F.col("pickup_zone").isNotNull())
        .groupBy("taxi_type", F.year("revenue_month").alias("year"), "pickup_zone")
        .agg(F.sum("total_revenue").cast(MONEY_TOTAL).alias("revenue"))
    )
    w = Window.partitionBy("taxi_type", "year").orderBy(F.desc("revenue"), F.asc("pickup_zone"))
    return (
        grouped.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("taxi_type", "year", "rank", "pickup_zone", "revenue")
    )


def warehouse_report(fact: DataFrame, mart: DataFrame, fhv_trips: DataFrame) -> DataFrame:
    """(question, subject, value): four standing questions about a built warehouse.

    Q3 counts repeated grain keys of the mart, Q4 names the green pickup zone
    with the most revenue in 2020, Q5 counts green trips of October 2019 and Q6
    the for-hire trips.
    """
    money, nobody = "decimal(38,3)", F.lit(None).cast("string")

    def count(df: DataFrame, question: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast(money).alias("value")).select(
            F.lit(question).alias("question"), nobody.alias("subject"), "value")

    zones = mart.where((F.col("taxi_type") == "green") & (F.year("revenue_month") == 2020)).groupBy("pickup_zone").agg(
        F.sum("total_revenue").cast(money).alias("revenue"))
    # A global aggregate gives a row even when there is no such zone.
    best = zones.agg(F.max(F.when(F.col("revenue").isNotNull(), F.struct("revenue", "pickup_zone"))).alias("best")).select(
        F.lit("Q4").alias("question"), F.col("best.pickup_zone").alias("subject"), F.col("best.revenue").alias("value"))
    return (count(monthly_grain_check(mart), "Q3").unionByName(best)
            .unionByName(count(service_period_filter(fact), "Q5")).unionByName(count(fhv_trips, "Q6")))
