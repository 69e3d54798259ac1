"""Building the whole warehouse in dependency order, with its data checks.

Each model is built after the models it reads; right after, its declared
checks run. A failing check of severity 'error' stops every model that
depends on the failing one, directly or not; a 'warn' failure (repeated trip
ids, which cleaning deliberately keeps as ties) blocks nothing.

Tables are written to the warehouse folder and the next model reads the
stored table, so each layer is computed once and lineage stays short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators import marts, quality
from tripyard.plans.models import TripModels
from tripyard.schemas import MONEY_TOTAL, PAYMENT_SEED_COLUMNS
from tripyard.sources.csv import read_seed_csv
from tripyard.sources.releases import Release, Snapshot, TableStore
from tripyard.sources.sinks import enforce_contract

# Models in build order, each with the models it reads.
MODEL_DEPENDENCIES: dict[str, list[str]] = {
    "dim_zones": [],
    "dim_payment_type": [],
    "stage_green": [],
    "stage_yellow": [],
    "stage_fhv": [],
    "union_trips": ["stage_green", "stage_yellow"],
    "dim_vendors": ["union_trips"],
    "clean_trips": ["union_trips", "dim_payment_type"],
    "fact_trips": ["clean_trips", "dim_zones"],
    "monthly_revenue": ["fact_trips"],
}

BUILD_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("failed_checks", T.LongType()),
])


def build_tables(m: TripModels) -> dict[str, DataFrame]:
    """Write every stored model in order, as one release; return all models, stored ones as stored."""
    built: dict[str, DataFrame] = {"payment_type_lookup": m.sources.payments}
    with m.store.release() as release:
        for name in ("dim_zones", "dim_payment_type", "dim_vendors", "clean_trips", "fact_trips", "monthly_revenue"):
            built[name] = _build_one(m, release, name, built)
    return built


def run_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, then run its 31 declared checks on the stored tables."""
    return quality.run_checks(build_tables(TripModels(spark, folder)), quality.WAREHOUSE_CHECKS)


def _build_one(m: TripModels, release: Release, name: str, built: dict[str, DataFrame]) -> DataFrame:
    if name in ("dim_zones", "dim_payment_type", "dim_vendors"):
        return release.write(name, getattr(m, name).coalesce(1))
    if name == "clean_trips":
        return m.release_clean_trips(release)
    if name == "fact_trips":
        return m.release_fact_trips(release, built["clean_trips"])
    if name == "monthly_revenue":
        return m.release_monthly_revenue(release, built["fact_trips"])
    return getattr(m, name)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build all models in dependency order, check each, skip dependants of errors.

    One row per model: status 'built' or 'skipped', its row count and its
    number of failing checks (both NULL when skipped).
    """
    m = TripModels(spark, folder)
    built: dict[str, DataFrame] = {"payment_type_lookup": m.sources.payments}
    blocked: set[str] = set()
    # The payment seed's own checks guard the payment dimension.
    seed = quality.run_checks(built, quality.checks_for("payment_type_lookup")).collect()
    if any(r["status"] == "error" for r in seed):
        blocked.add("dim_payment_type")
    report = []
    for name, needs in MODEL_DEPENDENCIES.items():
        if name in blocked or any(dep in blocked for dep in needs):
            blocked.add(name)
            report.append((name, "skipped", None, None))
            continue
        with m.store.release() as release:
            built[name] = _build_one(m, release, name, built)
        rows = built[name].agg(F.count(F.lit(1))).first()[0]
        checks = quality.checks_for(name)
        failed = 0
        if checks:
            # A handful of result rows, one per declared check of this model.
            results = quality.run_checks(built, checks).collect()
            failed = sum(1 for r in results if r["status"] != "pass")
            if any(r["status"] == "error" for r in results):
                blocked.add(name)
        report.append((name, "built", int(rows), failed))
    return spark.createDataFrame(report, BUILD_SCHEMA)


RELEASED_TABLES = {"clean_trips": "total_amount", "fact_trips": "total_amount", "monthly_revenue": "total_revenue"}


def release_warehouse(m: TripModels) -> None:
    """Replace the stored clean trips, trip fact and monthly mart together; if it fails, the last release stays."""
    with m.store.release() as release:
        m.release_monthly_revenue(release, m.release_fact_trips(release, m.release_clean_trips(release)))


def released_totals(snapshot: Snapshot) -> DataFrame:
    """(table_name, row_count, revenue) of the three tables as a reader of one release finds them."""
    return reduce(DataFrame.unionByName, [
        snapshot.read(name).agg(F.count("*").alias("row_count"), F.sum(money).cast(MONEY_TOTAL).alias("revenue")).select(
            F.lit(name).alias("table_name"), "row_count", "revenue") for name, money in RELEASED_TABLES.items()])


def quarantine_failing_trips(m: TripModels) -> DataFrame:
    """Store the trip fact with the checks that each row fails, apart from the rest if it fails any; return the failing rows.

    Reports read the partition `accepted = true` of the stored table judged_trips.
    """
    judged = quality.failed_checks(m.fact_trips, m.sources.zones)
    with m.store.release() as release:
        stored = release.write("judged_trips", judged.withColumn("accepted", F.size("failed_checks") == 0), ["accepted"],
                               gather=False)
    return stored.where("not accepted").select(*judged.columns)


def load_payment_seed(spark: SparkSession, csv_path: str, store: TableStore) -> DataFrame:
    """Read the payment lookup from CSV, check that its codes are filled and unique, and store it."""
    payments = read_seed_csv(spark, csv_path, PAYMENT_SEED_COLUMNS)
    checks = quality.checks_for("payment_type_lookup")
    failed = quality.run_checks({"payment_type_lookup": payments}, checks).where("failures > 0").collect()
    if failed:
        raise ValueError("; ".join(f"{r.column_name} {r.check_name}: {r.failures} failures" for r in failed))
    with store.release() as release:
        return release.write("payment_type_lookup", payments)


def publish_monthly_mart(m: TripModels) -> DataFrame:
    """Publish the monthly mart only if its columns match the declared contract; else the published one stays."""
    return publish_table(m.store, "published_monthly_revenue", m.monthly_revenue, marts.monthly_revenue_schema())


def publish_table(store: TableStore, name: str, df: DataFrame, declared: T.StructType) -> DataFrame:
    """Check the contract before writing; on success replace the table and return it."""
    checked = enforce_contract(df, declared)
    with store.release() as release:
        return release.write(name, checked)
