"""How later files revised the trips and revenue of each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import month_bucket
from tripyard.schemas import IDENTITY_KEY, MONEY_TOTAL


def file_month(source_file: Column) -> Column:
    """First day of the month in a monthly file's name."""
    return F.to_date(F.concat(F.regexp_extract(source_file, r"(\d{4}-\d{2})", 1), F.lit("-01")))


def revenue_revisions(trips: DataFrame) -> DataFrame:
    """Clean trips and revenue per service and pickup month, as known after each file month.

    trips are combined trips with source_file. Cleaning judges a trip anew
    whenever one of its rows arrives: it is void once both fare signs are in,
    and else counts its rows with the earliest dropoff so far. So only the
    changes that each arrival makes are computed, added up per month, and
    summed over the file months; no month is cleaned twice.
    """
    key = [*IDENTITY_KEY, "as_of_month"]
    fare, money = F.col("fare_amount"), F.col("total_amount")
    arrivals = trips.withColumn("as_of_month", file_month(F.col("source_file"))).groupBy(*key, "dropoff_datetime").agg(
        F.max(fare > 0).alias("charged"), F.max(fare < 0).alias("reversed"), F.count("*").alias("trips"),
        F.sum(money).cast(MONEY_TOTAL).alias("revenue"), F.count(money).alias("filled"))
    values = ["trips", "revenue", "filled"]
    # Few rows per trip are left; from here on each trip stays in its task.
    first = F.min(F.when(F.col("dropoff_datetime").isNotNull(), F.struct("dropoff_datetime", *values)))
    monthly = arrivals.repartition(*IDENTITY_KEY).groupBy(*key).agg(
        F.max("charged").alias("charged"), F.max("reversed").alias("reversed"), first.alias("first"))

    trip = Window.partitionBy(*IDENTITY_KEY).orderBy("as_of_month")
    so_far = trip.rowsBetween(Window.unboundedPreceding, 0)
    same_dropoff = Window.partitionBy(*IDENTITY_KEY, "first.dropoff_datetime").orderBy("as_of_month").rowsBetween(
        Window.unboundedPreceding, 0)
    summed = monthly.select(*key, F.max("charged").over(so_far).alias("charged"), F.max("reversed").over(so_far).alias("reversed"),
                            F.col("first.dropoff_datetime").alias("dropoff"),
                            *[F.sum(f"first.{v}").over(same_dropoff).alias(v) for v in values])
    # The earliest dropoff so far, with its newest sums.
    state = F.min(F.when(F.col("dropoff").isNotNull(), F.struct(
        "dropoff", (-F.unix_date("as_of_month")).alias("newest"), *values))).over(so_far)
    void = F.coalesce(F.col("charged") & F.col("reversed"), F.lit(False))
    judged = summed.withColumn("state", F.when(~void, state)).select(
        *key, *[F.coalesce(F.col(f"state.{v}"), F.lit(0)).alias(v) for v in values])
    changes = judged.select("as_of_month", "taxi_type", month_bucket(F.col("pickup_datetime")).alias("month"), *[
        (F.col(v) - F.coalesce(F.lag(v).over(trip), F.lit(0))).alias(v) for v in values])

    totals = changes.groupBy("as_of_month", "taxi_type", "month").agg(*[F.sum(v).alias(v) for v in values])
    # File months are as many as the months on record; every month gets a row for each of them.
    months = [r[0] for r in trips.select(file_month(F.col("source_file")).alias("m")).distinct().orderBy("m").collect()]
    unchanged = totals.select("taxi_type", "month", *[(F.col(v) * 0).alias(v) for v in values]).distinct().withColumn(
        "as_of_month", F.explode(F.array(*[F.lit(m) for m in months]).cast("array<date>")))
    steps = totals.unionByName(unchanged).groupBy("as_of_month", "taxi_type", "month").agg(*[F.sum(v).alias(v) for v in values])
    group = Window.partitionBy("taxi_type", "month").orderBy("as_of_month")
    known = steps.select("as_of_month", "taxi_type", "month", *[
        F.sum(v).over(group.rowsBetween(Window.unboundedPreceding, 0)).alias(v) for v in values])
    return known.withColumn("revenue_change", F.col("revenue") - F.coalesce(F.lag("revenue").over(group), F.lit(0))).where(
        "trips > 0").select(
        "as_of_month", "taxi_type", "month", F.col("trips").cast("bigint").alias("trips"),
        F.when(F.col("filled") > 0, F.col("revenue")).cast(MONEY_TOTAL).alias("revenue"),
        F.col("revenue_change").cast(MONEY_TOTAL).alias("revenue_change"))
