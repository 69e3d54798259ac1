"""Small hand-built trip tables for the tests.

Every trip row here is made up for the tests; the values only exercise the
rules (reversals, ties, NULL keys), they describe no real trip.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tripyard.schemas import TRIP_COLUMNS, struct


def ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def money(value: str | None) -> Decimal | None:
    return None if value is None else Decimal(value).quantize(Decimal("0.001"))


def trip(taxi_type="green", vendor_id=1, pickup="2019-10-01 10:00:00", dropoff="2019-10-01 10:10:00",
         pickup_location_id=5, dropoff_location_id=6, fare="10.00", total="12.00",
         passenger_count=1, trip_distance="1.50", payment_type=1, tip="0.00") -> dict:
    return {
        "taxi_type": taxi_type,
        "vendor_id": vendor_id,
        "rate_code_id": 1,
        "pickup_location_id": pickup_location_id,
        "dropoff_location_id": dropoff_location_id,
        "pickup_datetime": None if pickup is None else ts(pickup),
        "dropoff_datetime": None if dropoff is None else ts(dropoff),
        "store_and_fwd_flag": "N",
        "passenger_count": passenger_count,
        "trip_distance": money(trip_distance),
        "trip_type": 1,
        "fare_amount": money(fare),
        "extra": money("0.50"),
        "mta_tax": money("0.50"),
        "tip_amount": money(tip),
        "tolls_amount": money("0.00"),
        "ehail_fee": money("0.00"),
        "improvement_surcharge": money("0.30"),
        "total_amount": money(total),
        "payment_type": payment_type,
    }


def trips_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A DataFrame in the combined trip layout."""
    names = [n for n, _ in TRIP_COLUMNS]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], struct(TRIP_COLUMNS))
