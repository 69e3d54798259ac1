"""Every job against its SQL statement, on the small tables and on the odd ones
(NULLs, repeated rows and repeated keys); and properties of the jobs whose
answer is not one fixed table (samples, top-k with ties, estimates)."""

import pytest
from pyspark.sql import functions as F

from tests.support import bag_difference, data_dir, duckdb_rows
from tripyard import jobs
from tripyard.operators import expected_sql
from tripyard.plans.models import TripModels

ANSWERED = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(expected_sql)
    if name.endswith("_SQL") and name != "TRIP_COLUMNS_SQL"
    and hasattr(jobs, name[: -len("_SQL")].lower())
)


def test_most_jobs_have_an_answer():
    assert len(ANSWERED) >= 50


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ANSWERED)
def test_job_matches_sql(spark, scale, name):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, getattr(expected_sql, name.upper() + "_SQL"))
    assert df.columns == cols
    assert bag_difference([tuple(r) for r in df.collect()], expected) == ""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sampled_and_ranked_duplicates(spark, scale):
    folder = data_dir(scale)
    m = TripModels(spark, folder)
    groups = {tuple(r[:6]): r.cnt for r in jobs.duplicate_groups(spark, folder).collect()}
    sample = jobs.duplicate_rows_sample(spark, folder).collect()
    keys = {(r.vendor_id, r.pickup_datetime, r.dropoff_datetime, r.pickup_location_id,
             r.dropoff_location_id, r.total_amount) for r in sample}
    assert len(keys) <= 20 and all(k in groups for k in keys)
    for k in keys:
        assert sum(1 for r in sample if (r.vendor_id, r.pickup_datetime, r.dropoff_datetime,
                                         r.pickup_location_id, r.dropoff_location_id,
                                         r.total_amount) == k) == groups[k]
    counts = {r.trip_id: r[1] for r in m.fact_trips.groupBy("trip_id").count().collect()}
    top = jobs.top_duplicate_ids(spark, folder).collect()
    assert len(top) == min(50, sum(1 for c in counts.values() if c > 1))
    assert all(counts[r.trip_id] == r.cnt > 1 for r in top)
    cut = min(r.cnt for r in top) if top else 2
    assert all(c <= cut or any(r.trip_id == i for r in top) for i, c in counts.items())
    details = jobs.duplicate_id_details(spark, folder).collect()
    assert {r.trip_id for r in details} <= {i for i, c in counts.items() if c > 1}
    assert all(counts[r.trip_id] == r.cnt for r in details)
    fps = jobs.top_duplicate_fingerprints(spark, folder).collect()
    assert all(r.cnt > 1 for r in fps) and len(fps) <= 50


def test_strict_dedup_keeps_one_fact_row_per_id(spark):
    folder = data_dir("odd")
    fact = TripModels(spark, folder).fact_trips
    dedup = jobs.strict_dedup(spark, folder)
    assert dedup.count() == fact.select("trip_id").distinct().count()
    assert dedup.select("trip_id").distinct().count() == dedup.count()
    assert dedup.exceptAll(fact).count() == 0


def test_estimates_are_close(spark):
    folder = data_dir("sf0.01")
    m = TripModels(spark, folder)
    exact = {
        (r.month, r.taxi_type): r.n
        for r in m.union_trips.groupBy(F.trunc(F.to_date("pickup_datetime"), "month").alias("month"), "taxi_type")
        .agg(F.count_distinct(F.struct("vendor_id", "pickup_datetime", "pickup_location_id", "taxi_type")).alias("n"))
        .collect()
    }
    for r in jobs.approx_distinct_trip_identities(spark, folder).collect():
        assert abs(r.approx_identities - exact[(r.month, r.taxi_type)]) <= 0.05 * exact[(r.month, r.taxi_type)]
    durations = {}
    for r in m.fact_trips.where(F.col("trip_duration_minutes").isNotNull()).select(
            F.trunc(F.to_date("pickup_datetime"), "month").alias("month"), "taxi_type",
            "trip_duration_minutes").collect():
        durations.setdefault((r.month, r.taxi_type), []).append(r.trip_duration_minutes)
    for r in jobs.approx_trip_duration_quantiles(spark, folder).collect():
        values = sorted(durations[(r.month, r.taxi_type)])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for v in values if v < got)
            at_or_below = sum(1 for v in values if v <= got)
            assert below - 0.01 * n - 1 <= q * n <= at_or_below + 0.01 * n + 1


def test_quality_suite_and_build(spark):
    folder = data_dir("sf0.001")
    suite = jobs.run_quality_suite(spark, folder).collect()
    assert len(suite) == 31
    assert {r.status for r in suite} <= {"pass", "warn", "error"}
    fact_unique = [r for r in suite if (r.model, r.column_name, r.check_name) == ("fact_trips", "trip_id", "unique")]
    assert fact_unique[0].status in ("pass", "warn")
    built = {r.model: r for r in jobs.build_warehouse(spark, folder).collect()}
    assert list(built) == ["dim_zones", "dim_payment_type", "stage_green", "stage_yellow", "stage_fhv",
                           "union_trips", "dim_vendors", "clean_trips", "fact_trips", "monthly_revenue"]
    fact_errors = [r for r in suite if r.model == "fact_trips" and r.status == "error"]
    if fact_errors:
        assert built["monthly_revenue"].status == "skipped" and built["monthly_revenue"].row_count is None
    assert built["clean_trips"].row_count == TripModels(spark, folder).clean_trips.count()


def _check_sql(check) -> str:
    """One check's failure count, stated in plain SQL over the model CTEs."""
    table, col = check.model, check.column
    if check.check == "not_null":
        return f"SELECT count(*) FROM {table} WHERE {col} IS NULL"
    if check.check == "unique":
        return (f"SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL "
                f"GROUP BY {col} HAVING count(*) > 1)")
    if check.check == "accepted_values":
        values = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in check.values)
        return (f"SELECT count(DISTINCT {col}) FROM {table} "
                f"WHERE {col} IS NOT NULL AND {col} NOT IN ({values})")
    return (f"SELECT count(*) FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"(SELECT {check.parent_field} FROM {check.parent} WHERE {check.parent_field} IS NOT NULL)")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quality_suite_failures_match_sql(spark, scale):
    from tripyard.operators import quality

    folder = data_dir(scale)
    got = {(r.model, r.column_name, r.check_name): (r.failures, r.status)
           for r in jobs.run_quality_suite(spark, folder).collect()}
    dims = (
        ", dim_zones AS (SELECT CAST(LocationID AS INTEGER) AS location_id FROM zone_lookup)"
        ", dim_vendors AS (SELECT DISTINCT vendor_id FROM union_trips WHERE vendor_id IS NOT NULL)"
        ", dim_payment_type AS (SELECT CAST(payment_type AS INTEGER) AS payment_type_id FROM payment_type_lookup)"
    )
    for check in quality.WAREHOUSE_CHECKS:
        sql = "WITH " + expected_sql.MODEL_CTES.strip() + dims + "\n" + _check_sql(check)
        _, rows = duckdb_rows(folder, sql)
        failures = rows[0][0]
        status = "pass" if failures == 0 else check.severity
        assert got[(check.model, check.column, check.check)] == (failures, status), check


def test_raw_tables_load_with_their_row_counts(spark):
    folder = data_dir("sf0.001")
    first = {r.table_name: r.row_count for r in jobs.load_raw_tables(spark, folder, "raw_test").collect()}
    again = {r.table_name: r.row_count for r in jobs.load_raw_tables(spark, folder, "raw_test").collect()}
    m = TripModels(spark, folder)
    expected = {"green_tripdata": m.sources.green.count(), "yellow_tripdata": m.sources.yellow.count(),
                "fhv_tripdata": m.sources.fhv.count()}
    assert first == again == expected
    assert spark.table("raw_test.yellow_tripdata").count() == expected["yellow_tripdata"]


def test_models_published_as_views_answer_sql(spark):
    folder = data_dir("sf0.001")
    m = TripModels(spark, folder)
    names = m.register_views(prefix="v_")
    assert "v_fact_trips" in names
    assert spark.sql("SELECT count(*) FROM v_fact_trips").first()[0] == m.fact_trips.count()
    top = spark.sql("""
        SELECT pickup_zone, CAST(sum(total_revenue) AS DECIMAL(38,3)) AS revenue_2020
        FROM v_monthly_revenue
        WHERE taxi_type = 'green' AND revenue_month >= DATE '2020-01-01' AND revenue_month < DATE '2021-01-01'
        GROUP BY pickup_zone ORDER BY revenue_2020 DESC, pickup_zone LIMIT 1""").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in jobs.top_zone_from_monthly(spark, folder).collect()]


def test_mart_totals_equal_fact_totals_and_green_unions_agree(spark):
    folder = data_dir("odd")
    m = TripModels(spark, folder)
    fact = m.fact_trips.agg(F.count(F.lit(1)), F.sum("total_amount"), F.sum("passenger_count")).first()
    mart = m.monthly_revenue.agg(F.sum("total_trips"), F.sum("total_revenue"), F.sum("total_passengers")).first()
    assert tuple(fact) == tuple(mart)
    diff = jobs.union_mode_revenue_diff(spark, folder).where(F.col("taxi_type") == "green").collect()
    assert diff and all(r.difference == 0 for r in diff)
    by_name = m.union_trips.where(F.col("taxi_type") == "green")
    positional = m.union_trips_positional.where(F.col("taxi_type") == "green")
    assert by_name.exceptAll(positional).count() == 0 and positional.exceptAll(by_name).count() == 0


def test_repeats_are_compared_whole_only_where_hashes_repeat(spark):
    from tripyard.operators.profiles import exact_repeat_rows

    nan = float("nan")
    rows = [(1, 0.0, "a"), (1, -0.0, "b"), (2, nan, "a"), (2, nan, "a"), (None, None, "a"), (None, None, "c"), (3, 1.0, "a")]
    table = spark.createDataFrame(rows, "k int, x double, source_file string")
    found = exact_repeat_rows({"green": table, "fhv": table.where("false")})
    assert sorted(map(tuple, found.collect())) == [("fhv", 0, 0, 0), ("green", 7, 4, 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [_hash" in plan
