import hashlib
from datetime import date

from pyspark.sql import functions as F

from tests.rows import trip, trips_df
from tripyard.functions import (
    month_bucket,
    normalize_label,
    row_fingerprint,
    surrogate_key,
    trip_duration_minutes,
    vendor_label,
)
from tripyard.schemas import FINGERPRINT_COLUMNS, IDENTITY_KEY


def test_duration_counts_minute_boundaries(spark):
    df = trips_df(spark, [
        trip(pickup="2019-10-01 10:00:59", dropoff="2019-10-01 10:01:01"),
        trip(pickup="2019-10-01 10:01:01", dropoff="2019-10-01 10:00:59"),
        trip(pickup="2019-10-01 10:00:01", dropoff="2019-10-01 10:00:59"),
        trip(pickup="2019-03-10 01:59:00", dropoff="2019-03-10 03:01:00"),
        trip(pickup="2019-12-31 23:59:59", dropoff="2020-01-02 00:00:00"),
        trip(dropoff=None),
    ])
    got = [r[0] for r in df.select(
        trip_duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime"))).collect()]
    # A clock-change night in New York makes no difference on zone-free values.
    assert got == [1, -1, 0, 62, 1 + 24 * 60, None]


def test_surrogate_key_is_md5_of_bar_joined_text(spark):
    df = trips_df(spark, [trip(vendor_id=2, pickup="2020-01-05 07:08:09", pickup_location_id=None,
                               taxi_type="yellow")])
    got = df.select(surrogate_key(df.schema, IDENTITY_KEY)).first()[0]
    assert got == hashlib.md5(b"2|2020-01-05 07:08:09||yellow").hexdigest()


def test_fingerprint_skips_nulls_and_has_no_separator(spark):
    a = trip(pickup_location_id=1, dropoff_location_id=23)
    b = trip(pickup_location_id=12, dropoff_location_id=3)
    c = trip(passenger_count=None)
    df = trips_df(spark, [a, b, c])
    hashes = [r[0] for r in df.select(row_fingerprint(df.schema, FINGERPRINT_COLUMNS)).collect()]
    assert hashes[0] == hashes[1]
    text = "1" + "2019-10-01 10:00:00" + "2019-10-01 10:10:00" + "5" + "6" + "1.500" + "10.000" + "0.000" + "12.000" + "1"
    assert hashes[2] == hashlib.md5(text.encode()).hexdigest()


def test_labels_and_months(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (5,), (None,)], "v int")
    assert [r[0] for r in df.select(vendor_label(F.col("v"))).collect()] == [
        "Creative Mobile Technologies", "VeriFone Inc.", "Unknown/Other", None, None]
    assert spark.range(1).select(normalize_label(F.lit("  Green "))).first()[0] == "green"
    row = trips_df(spark, [trip(pickup="2019-10-31 23:59:59")]).select(
        month_bucket(F.col("pickup_datetime"))).first()[0]
    assert row == date(2019, 10, 1)


def test_keys_do_not_depend_on_the_session_time_zone(spark):
    # 02:30 on 2019-03-10 does not exist in New York; as a zone-free clock value it is kept.
    df = trips_df(spark, [trip(pickup="2019-03-10 02:30:00", dropoff="2019-03-10 03:10:00")])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        key, minutes = df.select(
            surrogate_key(df.schema, IDENTITY_KEY),
            trip_duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime")),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert key == hashlib.md5(b"1|2019-03-10 02:30:00|5|green").hexdigest()
    assert minutes == 40
