"""The physical plans are the ones wanted at scale: pushed filters, broadcast
lookups, pre-aggregation before shuffles and no Python in the hot path."""

import io
from contextlib import redirect_stdout

from tests.support import data_dir
from tripyard import jobs
from tripyard.operators import reports
from tripyard.plans.models import TripModels


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_period_filter_reaches_every_scan_and_prunes_yellow(spark):
    text = plan(jobs.service_period_trip_count(spark, data_dir("sf0.001")))
    green_scans = [b for b in text.split("\n\n") if "Scan parquet" in b and "green_tripdata" in b]
    # Both the rows and the identity aggregate read only October 2019.
    assert len(green_scans) >= 2
    assert all("GreaterThanOrEqual(lpep_pickup_datetime,2019-10-01" in b for b in green_scans)
    assert "yellow_tripdata" not in text


def test_lookups_are_broadcast_and_no_python_runs(spark):
    m = TripModels(spark, data_dir("sf0.001"))
    text = plan(m.monthly_revenue)
    assert text.count("BroadcastHashJoin") >= 3
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # The mart and the identity aggregates are partial before their shuffles.
    assert "partial_sum" in text and "partial_min" in text


def test_scans_read_only_needed_columns(spark):
    m = TripModels(spark, data_dir("sf0.001"))
    text = plan(reports.payment_type_trip_count(m.fact_trips))
    read_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas and all("congestion_surcharge" not in s and "store_and_fwd_flag" not in s
                                for s in read_schemas)
