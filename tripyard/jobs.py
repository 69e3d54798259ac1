"""Runnable jobs: each takes a session and the folder of raw tables.

Every job reads the raw trip tables and lookups stored in `folder`
(`<folder>/<table>.parquet`), builds the models it needs, and returns the
answer as a DataFrame. Jobs whose work includes storing a table write it under
the warehouse folder in the cluster's shared folder (spark.checkpoint.dir)
and return the table as stored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions import trip_duration_minutes

from tripyard.operators import (
    approx,
    cleaning,
    dimensions,
    duplicates,
    fhv,
    forecast,
    marts,
    profiles,
    quality,
    reports,
    revisions,
    vehicles,
)
from tripyard.plans import report_tables, warehouse
from tripyard.plans.models import TripModels, raw_with_pickup
from tripyard.session import warehouse_dir
from tripyard.sources import landing
from tripyard.sources.tables import read_table


def models(spark: SparkSession, folder: str) -> TripModels:
    """The lazily built models of the warehouse whose raw tables are in folder."""
    return TripModels(spark, folder)


def period_models(spark: SparkSession, folder: str, service: str, start: str, end: str) -> TripModels:
    """Models restricted, before cleaning, to one service's pickups in [start, end)."""
    return TripModels(spark, folder, reports.period_predicate(service, start, end))


# Staging and union -------------------------------------------------------

def stage_green(spark: SparkSession, folder: str) -> DataFrame:
    """Green meter records, typed and renamed into the 20-column trip layout."""
    return models(spark, folder).stage_green


def stage_yellow(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow meter records in the trip layout, with yellow's constant trip type and e-hail fee."""
    return models(spark, folder).stage_yellow


def stage_fhv(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire dispatch records, typed and renamed, labelled 'fhv'."""
    return models(spark, folder).stage_fhv


def union_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Staged green and yellow trips as one bag, columns matched by name: the input of cleaning."""
    return models(spark, folder).union_trips


def union_trips_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Staged green and yellow matched by position, reproducing the misaligned union for comparison."""
    return models(spark, folder).union_trips_positional


# Dimensions ----------------------------------------------------------------

def dim_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension: id, borough, zone name and service zone."""
    return models(spark, folder).dim_zones


def dim_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """The payment type dimension: code and description."""
    return models(spark, folder).dim_payment_type


def dim_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Vendors seen in the combined trips before cleaning, with their names."""
    return models(spark, folder).dim_vendors


# Cleaning ----------------------------------------------------------------

def fare_sign_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip identity, whether its rows hold a positive and a negative fare."""
    return cleaning.fare_sign_profile(models(spark, folder).union_trips)


def drop_voided_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Combined trips without the identities that hold both fare signs (reversals)."""
    m = models(spark, folder)
    return cleaning.drop_voided_trips(m.union_trips, m.sources.large)


def earliest_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest non-NULL dropoff per trip identity that is not a reversal."""
    return cleaning.earliest_dropoff(models(spark, folder).union_trips)


def keep_earliest_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of non-reversed identities with the identity's earliest dropoff; ties stay."""
    m = models(spark, folder)
    return cleaning.keep_earliest_dropoff(m.union_trips, m.sources.large)


def flag_voided_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every combined trip with a void flag judged on its seven-column group."""
    m = models(spark, folder)
    return cleaning.flag_voided_trips(m.union_trips, m.sources.large)


def payment_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Combined trips with payment code defaulted to 0 and its description."""
    m = models(spark, folder)
    return dimensions.payment_enrich(m.union_trips, m.sources.payments)


def zone_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Combined trips with pickup and dropoff borough and zone names."""
    m = models(spark, folder)
    return dimensions.zone_enrich(m.union_trips, m.sources.zones)


def trip_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Combined trips with their trip identity key, trip_id."""
    return cleaning.add_trip_id(models(spark, folder).union_trips)


def row_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Combined trips with their content fingerprint, row_hash."""
    return duplicates.with_fingerprint(models(spark, folder).union_trips)


def trip_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Combined trips with the duration in minute boundaries crossed."""
    trips = models(spark, folder).union_trips
    return trips.withColumn(
        "trip_duration_minutes",
        trip_duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime")),
    )


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean trips, store them, and return the stored table."""
    return models(spark, folder).write_clean_trips()


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Build the trip fact, replace the stored one, and return it as stored."""
    return models(spark, folder).write_fact_trips()


def strict_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The stored trip fact, built only if absent, reduced to exactly one row per trip id."""
    return cleaning.strict_dedup(models(spark, folder).stored_fact())


# Marts and reports --------------------------------------------------------

def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly mart, replace the stored one, and return it as stored."""
    return models(spark, folder).write_monthly_revenue()


def monthly_grain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Grain check of the monthly mart as stored, which is built only if there is none."""
    return marts.monthly_grain_check(models(spark, folder).stored_mart())


def service_period_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Fact trips of green service picked up in October 2019 (half-open range)."""
    m = period_models(spark, folder, reports.DEFAULT_SERVICE, reports.DEFAULT_START, reports.DEFAULT_END)
    return reports.service_period_filter(m.fact_trips)


def service_period_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of green fact trips picked up in October 2019."""
    m = period_models(spark, folder, reports.DEFAULT_SERVICE, reports.DEFAULT_START, reports.DEFAULT_END)
    return reports.service_period_trip_count(m.fact_trips)


def payment_type_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of fact trips paid by credit card (code 1)."""
    return reports.payment_type_trip_count(models(spark, folder).fact_trips)


def fact_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rows of the trip fact."""
    return reports.row_count(models(spark, folder).fact_trips, "count")


def fhv_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of staged for-hire records."""
    return reports.row_count(models(spark, folder).stage_fhv, "count")


def top_zone_from_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Green pickup zone with the highest 2020 revenue, re-aggregated from the monthly mart."""
    m = period_models(spark, folder, "green", "2020-01-01", "2021-01-01")
    return reports.top_zone_from_monthly(m.monthly_revenue)


def top_zone_from_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Green pickup zone with the highest 2020 revenue, straight from the fact."""
    m = period_models(spark, folder, "green", "2020-01-01", "2021-01-01")
    return reports.top_zone_from_trips(m.fact_trips)


def top_zones_per_service_year(spark: SparkSession, folder: str) -> DataFrame:
    """Five highest-revenue named pickup zones per service and year."""
    return reports.top_zones_per_service_year(models(spark, folder).monthly_revenue)


def borough_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly mart rolled up to pickup borough."""
    return marts.borough_monthly_revenue(models(spark, folder).monthly_revenue)


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and trip share per payment description, service and month."""
    return marts.payment_mix_by_month(models(spark, folder).fact_trips)


def airport_trip_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue of trips from or to an airport, per service and month."""
    m = models(spark, folder)
    return marts.airport_trip_revenue(m.fact_trips, m.sources.zones)


def vendor_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trips per vendor, service and month."""
    return marts.vendor_monthly_share(models(spark, folder).fact_trips)


def revenue_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each pickup zone's months of 2020 compared with those of 2019."""
    return marts.revenue_year_over_year(models(spark, folder).monthly_revenue)


def voided_trip_balance(spark: SparkSession, folder: str) -> DataFrame:
    """What removing voided trips discards, per trip."""
    return cleaning.voided_trip_balance(models(spark, folder).union_trips)


def report_from_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Four report questions answered from the stored fact and mart, which are built only if absent."""
    m = models(spark, folder)
    return reports.warehouse_report(m.stored_fact(), m.stored_mart(), m.stage_fhv)


def zone_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue between pickup and dropoff zones per service and month."""
    return marts.zone_pair_flows(models(spark, folder).fact_trips)


def monthly_service_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trips of green, yellow and for-hire side by side, with taxi revenue."""
    m = models(spark, folder)
    return marts.monthly_service_summary(m.fact_trips, m.stage_fhv)


def union_mode_revenue_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue under the by-name and the positional union, and the difference."""
    m = models(spark, folder)
    return marts.union_mode_revenue_diff(m.union_trips, m.union_trips_positional)


def void_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of combined trip rows removed as reversals, per service and month."""
    return cleaning.void_rate_by_month(models(spark, folder).union_trips)


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per service at each cleaning stage, down to distinct trips."""
    m = models(spark, folder)
    return profiles.cleaning_funnel(
        {"green": m.sources.green, "yellow": m.sources.yellow}, cleaning.cleaning_counts(m.union_trips))


def lone_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Negative-fare rows without a positive twin in their identity, per service and month."""
    return cleaning.lone_reversals(models(spark, folder).union_trips)


def zone_hourly_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per pickup zone, service and hour of day."""
    return marts.zone_hourly_pickups(models(spark, folder).fact_trips)


def driver_shift_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Idle time between the trips of each vehicle; gaps of four hours or more end a shift."""
    return vehicles.shift_gaps(read_table(spark, folder, "vehicle_trips"))


def revenue_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue of each month and service as known after each monthly file."""
    return revisions.revenue_revisions(models(spark, folder).trips_with_file)


def forecast_zone_demand(spark: SparkSession, folder: str, first: date = date(2020, 12, 1), days: int = 31) -> DataFrame:
    """Daily pickups of each zone and service in December 2020, next to their forecast from earlier trips."""
    m = models(spark, folder)
    return forecast.forecast_zone_demand(m.stored_fact(), m.sources.zones, first, days)


def build_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store all recurring reports, built from the stored fact and mart; one row per report."""
    return report_tables.build_report_tables(models(spark, folder))


# Duplicates ----------------------------------------------------------------

def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated six-column keys of the uncleaned combined trips, with their counts."""
    return duplicates.duplicate_groups(models(spark, folder).union_trips)


def surplus_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total surplus rows over all repeated keys of the combined trips."""
    return duplicates.surplus_duplicate_count(models(spark, folder).union_trips)


def duplicate_rows_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Full rows of the first twenty repeated keys, for inspection."""
    return duplicates.duplicate_rows_sample(models(spark, folder).union_trips)


def top_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty most repeated trip ids of the fact."""
    return duplicates.top_duplicate_ids(models(spark, folder).fact_trips)


def top_duplicate_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty most repeated content fingerprints of the fact."""
    return duplicates.top_duplicate_fingerprints(models(spark, folder).fact_trips)


def duplicate_id_details(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the stored trip fact, built only if absent, with the twenty most repeated trip ids, and their counts."""
    return duplicates.duplicate_id_details(models(spark, folder).stored_fact())


def trip_lookup(spark: SparkSession, folder: str, trip_id: str | None = None) -> DataFrame:
    """Rows of one trip id in the stored fact, built only if absent; by default the most repeated id.

    Bloom filters in the stored files let the scan skip row groups without the id.
    """
    fact = models(spark, folder).stored_fact()
    if trip_id is None:
        trip_id = _single(duplicates.most_repeated(fact, "trip_id"))
    return duplicates.trip_lookup(fact, trip_id)


def fingerprint_lookup(spark: SparkSession, folder: str, row_hash: str | None = None) -> DataFrame:
    """Uncleaned rows of one fingerprint; by default the most repeated one.

    Trips are stored with their fingerprints on the first call. Later ones hash
    nothing, and Bloom filters let them skip row groups without the fingerprint.
    """
    hashed = models(spark, folder).stored_fingerprints()
    if row_hash is None:
        row_hash = _single(duplicates.most_repeated(hashed, "row_hash"))
    return duplicates.fingerprint_lookup(hashed, row_hash)


def _single(df: DataFrame) -> str | None:
    """The value of a table of at most one row and one column."""
    row = df.first()
    return row[0] if row else None


# Checks ----------------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the fact columns that must be filled."""
    return quality.check_not_null(
        models(spark, folder).fact_trips,
        ["trip_id", "vendor_id", "taxi_type", "pickup_datetime", "total_amount"],
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ids repeated in the fact (a warning: cleaning keeps ties)."""
    return quality.check_unique(models(spark, folder).fact_trips, "trip_id")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor ids of the combined trips outside the named vendors."""
    return quality.check_accepted_values(models(spark, folder).union_trips, "vendor_id", [1, 2, 4])


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Fact zone ids missing from the zone dimension."""
    m = models(spark, folder)
    return quality.check_relationships(
        m.fact_trips, ["pickup_location_id", "dropoff_location_id"], m.dim_zones, "location_id"
    )


def check_source_freshness(spark: SparkSession, folder: str,
                           as_of: str = "2021-01-02 00:00:00") -> DataFrame:
    """Age of the newest pickup of each raw table against as_of, with warn and error status."""
    m = models(spark, folder)
    sources = {
        f"{s}_tripdata": pair for s, pair in raw_with_pickup(m.sources).items()
    }
    return quality.check_source_freshness(sources, as_of)


# Profiles ----------------------------------------------------------------

def raw_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every column of the three raw trip tables."""
    src = models(spark, folder).sources
    return profiles.raw_null_profile(
        {"green_tripdata": src.green, "yellow_tripdata": src.yellow, "fhv_tripdata": src.fhv}
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file, rows of earlier or later months and out-of-span clocks."""
    return profiles.late_arrival_report(raw_with_pickup(models(spark, folder).sources))


def exact_repeat_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows repeating another row exactly, apart from their file, per service."""
    src = models(spark, folder).sources
    return profiles.exact_repeat_rows({"green": src.green, "yellow": src.yellow, "fhv": src.fhv})


# For-hire ------------------------------------------------------------------

def fhv_monthly_trips_by_base(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips per dispatching base and month, with shared and zoned counts."""
    return fhv.fhv_monthly_trips_by_base(models(spark, folder).stage_fhv)


def fhv_zone_volume(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire pickups per pickup zone in 2019, with zone names."""
    m = models(spark, folder)
    return fhv.fhv_zone_volume(m.stage_fhv, m.sources.zones)


# Approximate -----------------------------------------------------------------

def approx_distinct_trip_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct trip identities per service and month (HyperLogLog++)."""
    return approx.approx_distinct_trip_identities(models(spark, folder).union_trips)


def approx_trip_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile trip duration per service and month."""
    return approx.approx_trip_duration_quantiles(models(spark, folder).fact_trips)


# Warehouse build, checks and publishing ---------------------------------------

def run_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the warehouse, then run its 31 declared checks."""
    return warehouse.run_quality_suite(spark, folder)


def quarantine_failing_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows that fail a declared check, with the names of those checks; the others are stored as accepted."""
    return warehouse.quarantine_failing_trips(models(spark, folder))


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build every model in dependency order, checking each; one row per model."""
    return warehouse.build_warehouse(spark, folder)


def publish_monthly_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the monthly mart only if it matches its declared contract."""
    return warehouse.publish_monthly_mart(models(spark, folder))


def load_raw_tables(spark: SparkSession, folder: str, namespace: str = "raw") -> DataFrame:
    """Replace the raw table of each service with its landed data; report rows loaded.

    The trip tables in `folder` are the landed months of each service.
    """
    location = f"{warehouse_dir(spark, folder)}/{namespace}.db"
    return landing.load_raw_tables(
        spark, models(spark, folder).sources.present(), namespace, location
    )
