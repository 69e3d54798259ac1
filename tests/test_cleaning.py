import os
from collections import Counter

from pyspark.sql import functions as F

from tests.rows import trip, trips_df
from tripyard.operators import cleaning
from tripyard.operators.joins import split_by_keys
from tripyard.schemas import IDENTITY_KEY


def _fares(df):
    return Counter(str(r["fare_amount"]) for r in df.collect())


def test_voids_go_by_sign_not_by_matching_amount(spark):
    rows = [
        # +10, -10 and +12 of one identity: all three go.
        trip(fare="10.00"), trip(fare="-10.00"), trip(fare="12.00"),
        # A lone negative stays, as do zero and NULL fares.
        trip(vendor_id=2, fare="-3.00"),
        trip(vendor_id=4, fare="0.00"), trip(vendor_id=4, fare=None),
        # Same identity in the other service is a different trip.
        trip(taxi_type="yellow", fare="10.00"),
    ]
    kept = cleaning.drop_voided_trips(trips_df(spark, rows))
    assert sorted((r["taxi_type"], r["vendor_id"]) for r in kept.collect()) == [
        ("green", 2), ("green", 4), ("green", 4), ("yellow", 1)]


def test_null_identity_parts_group_together(spark):
    rows = [trip(pickup_location_id=None, fare="5.00"), trip(pickup_location_id=None, fare="-5.00"),
            trip(pickup_location_id=7, fare="5.00")]
    kept = cleaning.drop_voided_trips(trips_df(spark, rows))
    assert [r["pickup_location_id"] for r in kept.collect()] == [7]
    profile = cleaning.fare_sign_profile(trips_df(spark, rows)).where(F.col("pickup_location_id").isNull())
    assert [(r["has_positive"], r["has_negative"]) for r in profile.collect()] == [(1, 1)]


def test_earliest_dropoff_keeps_ties_and_drops_null_dropoffs(spark):
    rows = [
        trip(dropoff="2019-10-01 10:10:00"), trip(dropoff="2019-10-01 10:10:00"),
        trip(dropoff="2019-10-01 10:12:00"), trip(dropoff=None),
        # An identity whose dropoffs are all NULL disappears.
        trip(vendor_id=2, dropoff=None),
    ]
    kept = cleaning.keep_earliest_dropoff(trips_df(spark, rows))
    assert kept.count() == 2
    earliest = {r["vendor_id"]: r["keep_dropoff_datetime"] for r in cleaning.earliest_dropoff(trips_df(spark, rows)).collect()}
    assert earliest[2] is None and earliest[1].minute == 10


def test_reversal_with_later_dropoff_is_removed_before_dedup(spark):
    rows = [trip(dropoff="2019-10-01 10:10:00", fare="10.00"),
            trip(dropoff="2019-10-01 10:13:00", fare="-10.00")]
    assert cleaning.keep_earliest_dropoff(trips_df(spark, rows)).count() == 0


def test_void_flag_uses_seven_columns_and_nulls(spark):
    rows = [trip(fare="10.00"), trip(taxi_type="yellow", fare="-10.00"),
            trip(vendor_id=2, fare="10.00"), trip(vendor_id=3, passenger_count=None, fare="10.00")]
    flags = {(r["taxi_type"], r["vendor_id"]): r["is_void"]
             for r in cleaning.flag_voided_trips(trips_df(spark, rows)).collect()}
    assert flags == {("green", 1): True, ("yellow", 1): True, ("green", 2): False, ("green", 3): None}


def test_clean_trips_labels_payment_and_ignores_partitioning(spark):
    payments = spark.createDataFrame(
        [(0, "Unknown"), (1, "Credit card"), (2, "Cash")], "payment_type bigint, description string")
    rows = [trip(payment_type=None), trip(vendor_id=2, payment_type=9), trip(vendor_id=4, payment_type=2)]
    df = trips_df(spark, rows)
    one = cleaning.clean_trips(df, payments)
    got = {r["vendor_id"]: (r["payment_type"], r["payment_type_description"]) for r in one.collect()}
    assert got == {1: (0, "Unknown"), 2: (9, "Unknown"), 4: (2, "Cash")}
    many = cleaning.clean_trips(df.repartition(5), payments)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_strict_dedup_leaves_one_row_per_id(spark):
    rows = [trip(), trip(), trip(vendor_id=2)]
    payments = spark.createDataFrame([(1, "Credit card")], "payment_type bigint, description string")
    clean = cleaning.clean_trips(trips_df(spark, rows), payments)
    assert clean.count() == 3
    dedup = cleaning.strict_dedup(clean)
    assert dedup.count() == dedup.select("trip_id").distinct().count() == 2


def test_void_rate_counts_rows_of_voided_identities(spark):
    rows = [trip(fare="10.00"), trip(fare="-10.00"), trip(vendor_id=2)]
    got = cleaning.void_rate_by_month(trips_df(spark, rows)).collect()
    assert [(r["rows"], r["void_rows"]) for r in got] == [(3, 2)]


def test_lone_reversals_are_negatives_without_a_positive_twin(spark):
    rows = [trip(fare="10.00"), trip(fare="-10.00"),
            trip(vendor_id=2, fare="-4.00", total="-5.00"), trip(vendor_id=2, fare="0.00"),
            trip(vendor_id=4, fare="6.00")]
    got = cleaning.lone_reversals(trips_df(spark, rows)).collect()
    assert [(r.rows, str(r.fare_amount), str(r.total_amount)) for r in got] == [(1, "-4.000", "-5.000")]


def test_identities_with_null_pickup_or_service_still_group(spark):
    rows = [trip(pickup=None, fare="10.00"), trip(pickup=None, fare="-10.00"),
            trip(pickup=None, vendor_id=2, dropoff="2019-10-01 10:10:00"),
            trip(pickup=None, vendor_id=2, dropoff="2019-10-01 10:11:00"),
            trip(taxi_type=None, vendor_id=3), trip(vendor_id=None, pickup_location_id=None)]
    kept = cleaning.keep_earliest_dropoff(trips_df(spark, rows)).collect()
    assert sorted((r.vendor_id or 0, r.dropoff_datetime.minute) for r in kept) == [(0, 10), (2, 10), (3, 10)]
    assert cleaning.drop_voided_trips(trips_df(spark, rows)).count() == 4


def test_rows_of_a_hot_trip_are_split_between_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    hot = trips_df(spark, [trip(vendor_id=7)]).crossJoin(spark.range(0, 20_000, 1, 8)).withColumn(
        "passenger_count", F.col("id").cast("int")).drop("id")
    others = trips_df(spark, [trip(vendor_id=i, fare=f) for i in range(10, 300) for f in ("5.00", "-5.00")])
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        for rule in (cleaning.drop_voided_trips, cleaning.keep_earliest_dropoff):
            kept = rule(hot.unionByName(others))
            assert len(kept.collect()) == 20_000
            assert "skew=true" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def test_balance_of_voided_trips(spark):
    rows = [trip(fare="10.00", total="12.00"), trip(fare="-10.00", total="-12.00"), trip(fare="12.00", total=None),
            trip(fare=None, total="1.00"), trip(vendor_id=2, fare="-3.00")]
    balance = cleaning.voided_trip_balance(trips_df(spark, rows)).collect()
    assert [(r.trip_rows, r.charge_rows, r.reversal_rows, str(r.net_fare), str(r.net_total)) for r in balance] == [
        (4, 2, 1, "12.000", "1.000")]


def test_large_feeds_are_cleaned_alike_and_ordinary_rows_stay(spark):
    # A third of the identities need a decision; NULL parts and hot identities are among both kinds.
    rows = []
    for i in range(400):
        own = dict(vendor_id=None if i % 50 == 0 else i, pickup_location_id=None if i % 7 == 0 else 5)
        rows.append(trip(**own))
        if i % 3 == 0:
            rows += [trip(**own, fare="-10.00")] if i % 2 else [trip(**own, dropoff="2019-10-01 10:12:00"), trip(**own, dropoff=None)]
    trips = trips_df(spark, rows + [trip(vendor_id=1)] * 200)
    for rule in (cleaning.drop_voided_trips, cleaning.keep_earliest_dropoff, cleaning.flag_voided_trips):
        assert sorted(map(str, rule(trips, large=True).collect())) == sorted(map(str, rule(trips).collect()))

    suspects, others = split_by_keys(trips, trips.where("vendor_id in (3, 13, 33)"), IDENTITY_KEY)
    assert suspects.count() + others.count() == trips.count() and others.where("vendor_id in (3, 13, 33)").count() == 0
    assert suspects.select(*IDENTITY_KEY).distinct().count() <= 5
    full, _ = split_by_keys(trips, trips, IDENTITY_KEY, bits=64)  # an overfull filter only means more to check
    assert full.count() == trips.count()


def test_only_possible_exceptions_are_shuffled_whole(spark, scratch):
    """With broadcast joins switched off, whole rows go through one exchange, below which the filter stands."""
    trips_df(spark, [trip(vendor_id=i) for i in range(50)] + [trip(vendor_id=3, fare="-10.00")]).write.parquet(f"{scratch}/trips")
    trips = spark.read.parquet(f"{scratch}/trips")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = cleaning.keep_earliest_dropoff(trips, large=True)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        _, others = split_by_keys(trips, trips.where("fare_amount < 0"), IDENTITY_KEY)
        ordinary = others._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    # Ordinary rows meet the filter where they are read: the only exchange is the one that builds it.
    assert "SortMergeJoin" not in ordinary and ordinary.count("Exchange hashpartitioning") == 1


def test_identities_are_counted_by_hash_in_large_feeds(spark):
    trips = trips_df(spark, [trip(vendor_id=i) for i in range(50)])
    plan = cleaning.keep_earliest_dropoff(trips, large=True)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(_hash" in plan


def test_feeds_of_a_hundred_megabytes_count_as_large(spark, scratch):
    from tripyard.sources.tables import TripSources

    for service in ("green", "yellow"):
        folder = os.path.join(scratch, f"{service}_tripdata.parquet")
        os.makedirs(folder)
        with open(os.path.join(folder, "part"), "wb") as file:  # made up for this test: only its length counts
            file.truncate(50 << 20)
    assert TripSources(spark, scratch).large
