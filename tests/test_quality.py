from tests.rows import trip, trips_df
from tripyard.operators import quality


def test_check_counts_and_statuses(spark):
    fact = trips_df(spark, [trip(), trip(), trip(vendor_id=2, pickup_location_id=0),
                            trip(vendor_id=3, total=None, dropoff_location_id=None)])
    fact = fact.withColumn("trip_id", fact["vendor_id"].cast("string"))
    zones = spark.createDataFrame([(5,), (6,)], "location_id int")
    checks = [
        quality.Check("f", "total_amount", quality.NOT_NULL),
        quality.Check("f", "vendor_id", quality.NOT_NULL),
        quality.Check("f", "trip_id", quality.UNIQUE, severity="warn"),
        quality.Check("f", "vendor_id", quality.ACCEPTED, values=(1, 2)),
        quality.Check("f", "pickup_location_id", quality.RELATIONSHIPS, parent="z", parent_field="location_id"),
        quality.Check("f", "dropoff_location_id", quality.RELATIONSHIPS, parent="z", parent_field="location_id"),
    ]
    got = {(r.column_name, r.check_name): (r.failures, r.status)
           for r in quality.run_checks({"f": fact, "z": zones}, checks).collect()}
    assert got == {
        ("total_amount", "not_null"): (1, "error"),
        ("vendor_id", "not_null"): (0, "pass"),
        ("trip_id", "unique"): (1, "warn"),
        ("vendor_id", "accepted_values"): (1, "error"),
        ("pickup_location_id", "relationships"): (1, "error"),
        ("dropoff_location_id", "relationships"): (0, "pass"),
    }


def test_relationship_rows_and_not_null_rows(spark):
    fact = trips_df(spark, [trip(pickup_location_id=0), trip(pickup_location_id=0, dropoff_location_id=0),
                            trip(pickup_location_id=None)])
    zones = spark.createDataFrame([(5,), (6,)], "location_id int")
    rel = sorted(tuple(r) for r in quality.check_relationships(
        fact, ["pickup_location_id", "dropoff_location_id"], zones, "location_id").collect())
    assert rel == [("dropoff_location_id", 0, 1), ("pickup_location_id", 0, 2)]
    nulls = {r.column_name: r.failures for r in quality.check_not_null(fact, ["pickup_location_id", "vendor_id"]).collect()}
    assert nulls == {"pickup_location_id": 1, "vendor_id": 0}


def test_freshness_thresholds(spark):
    df = spark.createDataFrame([(1,)], "x int").selectExpr(
        "TIMESTAMP_NTZ '2021-01-01 00:00:00' AS a", "TIMESTAMP_NTZ '2020-12-30 00:00:00' AS b",
        "TIMESTAMP_NTZ '2021-01-01 12:00:00' AS c")
    got = {r.source: (r.age_seconds, r.status) for r in quality.check_source_freshness(
        {"a": (df, "a"), "b": (df, "b"), "c": (df, "c")}, "2021-01-02 00:00:00").collect()}
    assert got == {"a": (86400, "pass"), "b": (259200, "error"), "c": (43200, "pass")}


def test_declared_suite_has_31_checks():
    assert len(quality.WAREHOUSE_CHECKS) == 31
    warn = [(c.model, c.column) for c in quality.WAREHOUSE_CHECKS if c.severity == "warn"]
    assert warn == [("clean_trips", "trip_id"), ("fact_trips", "trip_id")]
