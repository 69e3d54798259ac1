"""Streaming marts equal their batch counterparts, across restarts and late rows.

All trip rows here are made up for the tests.
"""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import normalized_bag
from tripyard.operators import cleaning, dimensions, fhv, marts, staging
from tripyard.schemas import RAW_FHV_COLUMNS, RAW_GREEN_COLUMNS, RAW_YELLOW_COLUMNS, struct
from tripyard.streaming.fhv_bases import run_fhv_base_stream
from tripyard.streaming.monthly_revenue import run_monthly_revenue_stream

_ARROW = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string(),
          "timestamp_ntz": pa.timestamp("us")}


def _write(folder, name, columns, rows, mtime):
    cols = columns + [("source_file", "string")]
    schema = pa.schema([pa.field(n, _ARROW[t]) for n, t in cols])
    table = pa.Table.from_pylist([dict(zip([n for n, _ in cols], r + (name,))) for r in rows], schema)
    path = os.path.join(folder, name.replace(".csv.gz", ".parquet"))
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def _green(vendor, pickup, dropoff, fare, zone=5):
    total = fare + 1.0
    return (vendor, pickup, dropoff, "N", 1, zone, 6, 1, 1.5, fare, 0.5, 0.5, 0.0, 0.0, None, 0.3, total, 1, 1, None)


def t(day, hour, minute):
    """A 2019 time; days past 31 run on into February."""
    return datetime(2019, 1 if day < 32 else 2, day if day < 32 else day - 31, hour, minute)


def d(month, day):
    return datetime(2019, month, day, 8, 0)


def _lookups(spark):
    zones = spark.createDataFrame([(5, "Eastbank", "Mill Park", "Boro Zone"), (6, "Westmere", "Old Yards", "Boro Zone")],
                                  "LocationID bigint, Borough string, Zone string, service_zone string")
    payments = spark.createDataFrame([(1, "Credit card")], "payment_type bigint, description string")
    return zones, payments


def _batch_mart(spark, folder, zones, payments):
    raw = spark.read.schema(struct(RAW_GREEN_COLUMNS + [("source_file", "string")])).parquet(folder)
    trips = staging.union_trips(staging.stage_green(raw), staging.stage_yellow(
        spark.createDataFrame([], struct(RAW_YELLOW_COLUMNS))))
    return marts.monthly_revenue(dimensions.fact_trips(cleaning.clean_trips(trips, payments), zones))


def test_late_reversal_and_restart(spark, scratch):
    green, yellow = os.path.join(scratch, "green"), os.path.join(scratch, "yellow")
    os.makedirs(green)
    os.makedirs(yellow)
    zones, payments = _lookups(spark)
    _write(green, "green_tripdata_2019-01.csv.gz", RAW_GREEN_COLUMNS, [
        _green(1, t(3, 10, 0), t(3, 10, 20), 10.0),
        _green(2, t(4, 11, 0), t(4, 11, 15), 8.0),
        _green(2, t(4, 11, 0), t(4, 11, 17), 8.0),
    ], 1_000_000)
    state, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")
    first = run_monthly_revenue_stream(spark, green, yellow, zones, payments, state, checkpoint)
    assert [r.total_trips for r in first.collect()] == [2]
    # A later file reverses the first trip and adds a late January trip.
    _write(green, "green_tripdata_2019-02.csv.gz", RAW_GREEN_COLUMNS, [
        _green(1, t(3, 10, 0), t(3, 10, 21), -10.0),
        _green(3, t(20, 9, 0), t(20, 9, 30), 20.0),
        _green(3, t(33, 9, 0), t(33, 9, 30), 7.0),
    ], 1_000_100)
    second = run_monthly_revenue_stream(spark, green, yellow, zones, payments, state, checkpoint)
    expected = _batch_mart(spark, green, zones, payments)
    assert normalized_bag(second.collect()) == normalized_bag(expected.collect())
    assert sorted(r.total_trips for r in second.collect()) == [1, 2]


def test_fhv_counts_stream_without_double_counting(spark, scratch):
    src = os.path.join(scratch, "fhv")
    os.makedirs(src)
    _write(src, "fhv_tripdata_2019-01.csv.gz", RAW_FHV_COLUMNS, [
        ("B00001", d(1, 2), None, 5.0, None, 1, None), ("b00001 ", d(1, 3), None, None, None, None, None)], 1_000_000)
    args = (os.path.join(scratch, "counts"), os.path.join(scratch, "cp"))
    run_fhv_base_stream(spark, src, *args)
    _write(src, "fhv_tripdata_2019-02.csv.gz", RAW_FHV_COLUMNS, [
        ("B00001", d(1, 28), None, 7.0, None, None, None), ("B00002", d(2, 1), None, 1.0, None, None, None)], 1_000_100)
    got = run_fhv_base_stream(spark, src, *args)
    raw = spark.read.schema(struct(RAW_FHV_COLUMNS + [("source_file", "string")])).parquet(src)
    expected = fhv.fhv_monthly_trips_by_base(staging.stage_fhv(raw))
    assert normalized_bag(got.collect()) == normalized_bag(expected.collect())
    rows = {(r.month.month, r.base): (r.trips, r.shared_trips, r.trips_with_pickup_zone) for r in got.collect()}
    assert rows == {(1, "B00001"): (3, 1, 2), (2, "B00002"): (1, 0, 1)}
