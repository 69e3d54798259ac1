"""Revisions equal a new cleaning of all files known at each month. The trips are made up."""

import random

from pyspark.sql import functions as F

from tests.rows import trip, trips_df
from tripyard.functions import month_bucket
from tripyard.operators import cleaning
from tripyard.operators.revisions import file_month, revenue_revisions
from tripyard.schemas import TRIP_NAMES


def test_revisions_equal_cleaning_each_time_anew(spark):
    draw = random.Random(3)
    rows, files = [], []
    for _ in range(500):
        number = draw.randint(1, 60)
        rows.append(trip(
            taxi_type=["green", "yellow"][number % 2], vendor_id=number, pickup=f"2019-0{number % 3 + 1}-05 10:00:00",
            dropoff=draw.choice(["2019-01-05 10:10:00", "2019-01-05 10:12:00", "2019-01-05 10:15:00", None]),
            pickup_location_id=draw.choice([5, None]), fare=draw.choice(["8.00"] * 12 + ["-8.00", "0.00", None]),
            total=draw.choice(["9.50", "10.00", None])))
        files.append(f"green_tripdata_2019-{draw.choice(['01', '02', '04', '05', '09'])}.csv.gz")
    base = trips_df(spark, rows)
    trips = spark.createDataFrame([(*r, f) for r, f in zip(base.collect(), files)],
                                  base.schema.add("source_file", "string"))
    got = {(r.as_of_month, r.taxi_type, r.month): (r.trips, r.revenue, r.revenue_change) for r in revenue_revisions(trips).collect()}
    months = sorted(r[0] for r in trips.select(file_month(F.col("source_file"))).distinct().collect())
    expected, last = {}, {}
    for month in months:
        clean = cleaning.keep_earliest_dropoff(trips.where(file_month(F.col("source_file")) <= F.lit(month)).select(*TRIP_NAMES))
        now = {(r.taxi_type, r.month): (r.n, r.revenue) for r in clean.groupBy(
            "taxi_type", month_bucket(F.col("pickup_datetime")).alias("month")).agg(
            F.count("*").alias("n"), F.sum("total_amount").alias("revenue")).collect()}
        for key, (n, revenue) in now.items():
            expected[(month, *key)] = (n, revenue, (revenue or 0) - (last.get(key, (0, 0))[1] or 0))
        last = now
    assert got == expected and len(got) > 20
    assert revenue_revisions(trips.limit(0)).count() == 0
