"""Jobs on stored tables: what is stored is read as it stands, and only needed tables are opened."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir, normalized_bag
from tripyard import jobs, session
from tripyard.plans.models import TripModels


@pytest.fixture()
def folder(scratch):
    """A folder of its own, so that its warehouse starts empty."""
    own = os.path.join(scratch, "tables")
    shutil.copytree(data_dir("sf0.001"), own)
    os.chmod(own, 0o755)
    return own


def test_grain_check_finds_a_doubled_mart_and_leaves_it(spark, folder):
    assert jobs.monthly_grain_check(spark, folder).count() == 0
    m = TripModels(spark, folder)
    mart = m.stored_mart()
    rows = mart.count()
    with m.store.release() as release:
        release.write("monthly_revenue", mart.unionByName(mart))
    repeated = jobs.monthly_grain_check(spark, folder)
    assert repeated.count() == rows and repeated.where("n != 2").count() == 0
    assert m.stored_mart().count() == 2 * rows


def test_reports_agree_on_stored_and_fresh_tables(spark, folder):
    answers = {r.question: (r.subject, r.value) for r in jobs.report_from_warehouse(spark, folder).collect()}
    best = jobs.top_zone_from_monthly(spark, folder).first()
    assert answers["Q3"] == (None, 0) and answers["Q4"][0] == best[0]
    assert answers["Q5"][1] == jobs.service_period_trip_count(spark, folder).first()[0]
    assert answers["Q6"][1] == jobs.fhv_trip_count(spark, folder).first()[0]


def test_only_needed_tables_are_opened(spark, scratch):
    shutil.copy(os.path.join(data_dir("sf0.001"), "zone_lookup.parquet"), scratch)
    assert jobs.dim_zones(spark, scratch).count() == 265
    assert jobs.load_raw_tables(spark, scratch, "empty_raw").count() == 0


def test_an_error_stops_everything_that_depends_on_it(spark, folder):
    # A service that no check accepts, made up for this test.
    zones = os.path.join(folder, "zone_lookup.parquet")
    doubled = spark.read.parquet(os.path.join(data_dir("sf0.001"), "zone_lookup.parquet"))
    doubled.unionByName(doubled.where(F.col("LocationID") == 1)).write.parquet(zones + ".new")
    os.chmod(zones, 0o644)
    os.rename(zones, zones + ".old")
    os.rename(zones + ".new", zones)
    built = {r.model: r.status for r in jobs.build_warehouse(spark, folder).collect()}
    assert {m for m, status in built.items() if status == "skipped"} == {"fact_trips", "monthly_revenue"}


def test_a_uri_names_one_warehouse_from_everywhere(spark, monkeypatch, tmp_path):
    first = session.warehouse_dir(spark, "s3a://bucket/trips")
    monkeypatch.chdir(tmp_path)
    assert session.warehouse_dir(spark, "s3a://bucket/trips/") == first


def test_report_tables_hold_the_reports(spark, folder):
    first = {r.report: (r.row_count, r.trips) for r in jobs.build_report_tables(spark, folder).collect()}
    m = TripModels(spark, folder)
    stored, facts = m.store.current(), m.stored_fact().count()
    for name in ("payment_mix_by_month", "vendor_monthly_share", "zone_pair_flows", "borough_monthly_revenue"):
        assert first[name][1] == facts
    for name in first:
        assert normalized_bag(stored.read(name).collect()) == normalized_bag(getattr(jobs, name)(spark, folder).collect()), name
    assert first["top_zones_per_service_year"][1] is None
    assert {r.report: (r.row_count, r.trips) for r in jobs.build_report_tables(spark, folder).collect()} == first


def test_lookups_read_the_stored_fact(spark, folder):
    m = TripModels(spark, folder)
    fact = m.fact_trips
    top = fact.groupBy("trip_id").count().orderBy(F.desc("count"), "trip_id").first()[0]
    expected = normalized_bag(fact.where(F.col("trip_id") == top).collect())
    assert normalized_bag(jobs.trip_lookup(spark, folder).collect()) == expected
    # Raw tables are no longer needed, so nothing is cleaned again.
    for service in ("green", "yellow"):
        path = os.path.join(folder, f"{service}_tripdata.parquet")
        plan = jobs.trip_lookup(spark, folder, top)._jdf.queryExecution().executedPlan().toString()
        assert os.path.basename(path) not in plan
    assert normalized_bag(jobs.trip_lookup(spark, folder, top).collect()) == expected
    assert jobs.duplicate_id_details(spark, folder).where(F.col("trip_id") == top).count() == sum(expected.values())


def test_fingerprint_lookups_hash_trips_once(spark, folder):
    hashed = jobs.row_fingerprints(spark, folder)
    top = hashed.groupBy("row_hash").count().orderBy(F.desc("count"), "row_hash").first()[0]
    expected = hashed.where(F.col("row_hash") == top)
    found = jobs.fingerprint_lookup(spark, folder)
    assert found.columns == hashed.columns and normalized_bag(found.collect()) == normalized_bag(expected.collect())
    plan = jobs.fingerprint_lookup(spark, folder, top)._jdf.queryExecution().executedPlan().toString()
    assert "md5" not in plan and "trip_fingerprints" in plan
    assert jobs.fingerprint_lookup(spark, folder, "no such hash").count() == 0


def test_forecast_learns_only_from_earlier_trips(spark, folder):
    from datetime import date

    from tripyard.operators.forecast import forecast_zone_demand

    m = TripModels(spark, folder)
    fact = m.stored_fact()
    whole = forecast_zone_demand(fact, m.sources.zones, date(2020, 12, 1), 31)
    earlier = forecast_zone_demand(fact.where("pickup_datetime < '2020-12-01'"), m.sources.zones, date(2020, 12, 1), 31)
    key = ["day", "taxi_type", "pickup_location_id", "predicted_trips"]
    assert whole.count() == 31 * 2 * 265 and normalized_bag(whole.select(*key).collect()) == normalized_bag(earlier.select(*key).collect())
    assert whole.where("predicted_trips < 0 or predicted_trips is null").count() == 0
    assert whole.agg(F.sum("trips")).first()[0] == fact.where(
        "pickup_datetime >= '2020-12-01' and pickup_datetime < '2021-01-01' and pickup_location_id between 1 and 265").count()


def test_trips_are_gathered_before_ids_and_names_widen_them(spark, folder):
    m = TripModels(spark, folder)
    plan = m.clean_trips_by_month._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RebalancePartitions")
    assert "md5" in above and "md5" not in below
    assert normalized_bag(m.clean_trips_by_month.collect()) == normalized_bag(m.clean_trips.collect())


def test_stored_files_are_compressed_with_zstd(spark, folder):
    import pyarrow.parquet as pq

    path = next(p for p in TripModels(spark, folder).stored_fact().inputFiles() if p.endswith(".parquet"))
    assert pq.ParquetFile(path.removeprefix("file://")).metadata.row_group(0).column(0).compression == "ZSTD"


def test_quarantine_writes_rows_where_they_are(spark, folder, monkeypatch):
    from tripyard.sources import releases

    monkeypatch.setattr(releases, "gathered", None)
    failing = jobs.quarantine_failing_trips(spark, folder)
    stored = TripModels(spark, folder).store.read("judged_trips")
    assert stored.where("not accepted").count() == failing.count()
    assert stored.count() == jobs.fact_trip_count(spark, folder).first()[0]
