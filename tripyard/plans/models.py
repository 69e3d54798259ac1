"""The warehouse's models, built lazily from one folder of raw tables.

Each model is a DataFrame defined once from the models it depends on; asking
for the monthly mart builds one Catalyst plan from the raw scans up, so only
the columns and rows the mart needs are read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions import month_bucket
from tripyard.operators import cleaning, dimensions, duplicates, marts, staging
from tripyard.session import warehouse_dir
from tripyard.sources.releases import Release, TableStore, gathered
from tripyard.sources.tables import TripSources

# Stored trip tables are partitioned by service and pickup month: every
# trip identity, and so every trip id, lives in exactly one partition.
TRIP_PARTITIONS = ["taxi_type", "pickup_month"]
# Each row group of a stored fact keeps a Bloom filter of its trip ids.
TRIP_LOOKUPS = ["trip_id"]


def trip_store(spark: SparkSession, root: str) -> TableStore:
    """A store for trip tables: their ids are hashes, which zstd stores in half the space of the usual compression."""
    return TableStore(spark, root, "zstd")


def with_pickup_month(df: DataFrame) -> DataFrame:
    return df.withColumn("pickup_month", month_bucket(F.col("pickup_datetime")))


def gathered_by_month(trips: DataFrame) -> DataFrame:
    """The same rows, those of a stored partition together.

    Gather trips before ids, names and labels are added: they double the bytes
    of a row, and each task can add them to the rows that it got.
    """
    return gathered(with_pickup_month(trips), TRIP_PARTITIONS).drop("pickup_month")


class TripModels:
    """Lazily built models of one warehouse, from raw tables in `folder`.

    identity_filter, if given, is a predicate on identity parts only (service,
    pickup time, vendor, pickup zone). Cleaning judges each identity on its
    own rows, so keeping whole identities before cleaning yields exactly the
    clean rows that filtering afterwards would: a question about one service
    and period then reads and cleans only that slice, on both sides of every
    identity join.
    """

    def __init__(self, spark: SparkSession, folder: str, identity_filter=None):
        self.spark = spark
        self.folder = folder
        self.identity_filter = identity_filter
        self.sources = TripSources(spark, folder)

    @cached_property
    def stage_green(self) -> DataFrame:
        return staging.stage_green(self.sources.green)

    @cached_property
    def stage_yellow(self) -> DataFrame:
        return staging.stage_yellow(self.sources.yellow)

    @cached_property
    def stage_fhv(self) -> DataFrame:
        return staging.stage_fhv(self.sources.fhv)

    @cached_property
    def union_trips(self) -> DataFrame:
        trips = staging.union_trips(self.stage_green, self.stage_yellow)
        return trips if self.identity_filter is None else trips.where(self.identity_filter)

    @cached_property
    def trips_with_file(self) -> DataFrame:
        """The combined trips with source_file, the monthly file that each row came in."""
        keep = ("source_file",)
        green, yellow = staging.stage_green(self.sources.green, keep), staging.stage_yellow(self.sources.yellow, keep)
        return green.unionByName(yellow.withColumn("ehail_fee", F.col("ehail_fee").cast(green.schema["ehail_fee"].dataType)))

    @cached_property
    def union_trips_positional(self) -> DataFrame:
        return staging.union_trips_positional(self.stage_green, self.stage_yellow)

    @cached_property
    def dim_zones(self) -> DataFrame:
        return dimensions.dim_zones(self.sources.zones)

    @cached_property
    def dim_payment_type(self) -> DataFrame:
        return dimensions.dim_payment_type(self.sources.payments)

    @cached_property
    def dim_vendors(self) -> DataFrame:
        return dimensions.dim_vendors(self.union_trips)

    @cached_property
    def clean_trips(self) -> DataFrame:
        return cleaning.clean_trips(self.union_trips, self.sources.payments, self.sources.large)

    @cached_property
    def clean_trips_by_month(self) -> DataFrame:
        """The clean trips, gathered by the partitions they are stored in."""
        kept = cleaning.keep_earliest_dropoff(self.union_trips, self.sources.large)
        return cleaning.label_trips(gathered_by_month(kept), self.sources.payments)

    @cached_property
    def fact_trips(self) -> DataFrame:
        return dimensions.fact_trips(self.clean_trips, self.sources.zones)

    @cached_property
    def monthly_revenue(self) -> DataFrame:
        return marts.monthly_revenue(self.fact_trips)

    VIEW_MODELS = (
        "stage_green", "stage_yellow", "stage_fhv", "union_trips", "dim_zones",
        "dim_payment_type", "dim_vendors", "clean_trips", "fact_trips", "monthly_revenue",
    )

    def register_views(self, prefix: str = "") -> list[str]:
        """Publish every model as a temporary view, so SQL can query it by name.

        A view stores no rows: each query over it is planned from the raw
        tables like the DataFrame it names. Returns the view names.
        """
        names = []
        for model in self.VIEW_MODELS:
            getattr(self, model).createOrReplaceTempView(prefix + model)
            names.append(prefix + model)
        return names

    # Stored tables -----------------------------------------------------

    @cached_property
    def store(self) -> TableStore:
        """The tables stored for this folder, under the cluster's shared folder."""
        return trip_store(self.spark, warehouse_dir(self.spark, self.folder))

    def release_clean_trips(self, release: Release) -> DataFrame:
        """Put the clean trips into a release; return them as written."""
        release.write("clean_trips", with_pickup_month(self.clean_trips_by_month), TRIP_PARTITIONS, TRIP_LOOKUPS, gather=False)
        return release.read("clean_trips").select(*self.clean_trips.columns)

    def release_fact_trips(self, release: Release, clean: DataFrame | None = None) -> DataFrame:
        """Put the trip fact, built from `clean` as stored or from the raw trips, into a release; return it as written."""
        fact = dimensions.fact_trips(self.clean_trips_by_month if clean is None else clean, self.sources.zones)
        release.write("fact_trips", with_pickup_month(fact), TRIP_PARTITIONS, TRIP_LOOKUPS, gather=False)
        return release.read("fact_trips").select(*fact.columns)

    def release_monthly_revenue(self, release: Release, fact: DataFrame | None = None) -> DataFrame:
        """Put the monthly mart, built from `fact` or the lazy fact, into a release; return it as written."""
        return release.write("monthly_revenue", self.monthly_revenue if fact is None else marts.monthly_revenue(fact))

    def write_clean_trips(self) -> DataFrame:
        """Replace the stored clean trips; return them as stored."""
        with self.store.release() as release:
            return self.release_clean_trips(release)

    def write_fact_trips(self) -> DataFrame:
        """Replace the stored trip fact; return it as stored."""
        with self.store.release() as release:
            return self.release_fact_trips(release)

    def write_monthly_revenue(self) -> DataFrame:
        """Replace the stored monthly mart; return it as stored."""
        with self.store.release() as release:
            return self.release_monthly_revenue(release)

    def stored_fact(self) -> DataFrame:
        """The trip fact as stored, left as it is; built and stored first if absent."""
        stored = self.store.current()
        if "fact_trips" not in stored:
            return self.write_fact_trips()
        return stored.read("fact_trips").drop("pickup_month")

    def release_fingerprints(self, release: Release) -> None:
        """Put the combined trips with their content fingerprints into a release."""
        hashed = with_pickup_month(duplicates.with_fingerprint(gathered_by_month(self.union_trips)))
        release.write("trip_fingerprints", hashed, TRIP_PARTITIONS, ["row_hash"], gather=False)

    def write_fingerprints(self) -> DataFrame:
        """Replace the stored combined trips with fingerprints; return them as stored."""
        with self.store.release() as release:
            self.release_fingerprints(release)
        return self.stored_fingerprints()

    def stored_fingerprints(self) -> DataFrame:
        """The combined trips with their fingerprints as stored, left as they are; built and stored first if absent."""
        stored = self.store.current()
        if "trip_fingerprints" not in stored:
            return self.write_fingerprints()
        return stored.read("trip_fingerprints").drop("pickup_month")

    def stored_mart(self) -> DataFrame:
        """The monthly mart as stored, left as it is; built from the stored fact first if absent."""
        stored = self.store.current()
        if "monthly_revenue" not in stored:
            fact = self.stored_fact()
            with self.store.release() as release:
                return self.release_monthly_revenue(release, fact)
        return stored.read("monthly_revenue")


def raw_with_pickup(sources: TripSources, services=("green", "yellow", "fhv")) -> dict:
    """service -> (raw table, its pickup time column)."""
    return {s: (sources.raw(s), schemas.RAW_PICKUP_COLUMN[s]) for s in services}
