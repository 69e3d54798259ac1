"""The recurring reports, each stored as a table of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators import marts, reports
from tripyard.plans.models import TripModels

#: What counts the trips of each report; None where rows are no sums of trips.
TRIP_COUNTS = {
    "payment_mix_by_month": "trips",
    "vendor_monthly_share": "trips",
    "zone_pair_flows": "trips",
    "airport_trip_revenue": "trips",
    "monthly_service_summary": "trips",
    "borough_monthly_revenue": "total_trips",
    "revenue_year_over_year": "trips_2019 + trips_2020",
    "top_zones_per_service_year": None,
}


def build_report_tables(m: TripModels) -> DataFrame:
    """Build every report from the stored fact and mart, and store all of them as one release.

    A fact or mart already stored is read as it stands; an absent one is built
    and stored first. Output: report, row_count, and trips, the trips that the
    report counts.
    """
    fact, mart = m.stored_fact(), m.stored_mart()
    built = {
        "payment_mix_by_month": marts.payment_mix_by_month(fact),
        "vendor_monthly_share": marts.vendor_monthly_share(fact),
        "zone_pair_flows": marts.zone_pair_flows(fact),
        "airport_trip_revenue": marts.airport_trip_revenue(fact, m.sources.zones),
        "monthly_service_summary": marts.monthly_service_summary(fact, m.stage_fhv),
        "borough_monthly_revenue": marts.borough_monthly_revenue(mart),
        "revenue_year_over_year": marts.revenue_year_over_year(mart),
        "top_zones_per_service_year": reports.top_zones_per_service_year(mart),
    }
    with m.store.release() as release:
        stored = {name: release.write(name, report) for name, report in built.items()}
    return reduce(DataFrame.unionByName, [
        report.agg(F.count("*").alias("row_count"), _trips(TRIP_COUNTS[name]).alias("trips")).select(
            F.lit(name).alias("report"), "row_count", "trips")
        for name, report in stored.items()])


def _trips(count: str | None):
    if count is None:
        return F.first(F.lit(None).cast("bigint"))
    return F.coalesce(F.sum(F.expr(count)), F.lit(0)).cast("bigint")
