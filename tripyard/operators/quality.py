"""Data checks: NULLs, uniqueness, accepted values, relationships, freshness.

Each check returns its failing values (or counts) as a DataFrame. The suite
runs the warehouse's declared checks and reports one row per check, grouping
the checks of one table into as few passes as possible: all NULL counts of a
table come from a single aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions import ntz
from tripyard.functions.time import minute_index
from tripyard.operators.joins import broadcast_if_small

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED = "accepted_values"
RELATIONSHIPS = "relationships"


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, failures): NULL rows per column, all from one aggregate."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "failures")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by more than one row, with n; NULLs are ignored."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with n; NULL passes."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_relationships(child: DataFrame, columns: list[str], parent: DataFrame,
                        field: str) -> DataFrame:
    """(column_name, location_id, n): non-NULL child keys missing from the parent.

    The checked columns are stacked into one key column so the child is read
    once and meets the parent keys in a single anti-join.
    """
    stacked = child.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("_ref")) for c in columns])
        ).alias("_pair")
    ).select("_pair.column_name", "_pair._ref").where(F.col("_ref").isNotNull())
    keys = broadcast_if_small(parent.select(F.col(field).alias("_parent_key")).distinct())
    missing = stacked.join(keys, F.col("_ref") == F.col("_parent_key"), "left_anti")
    return missing.groupBy("column_name", F.col("_ref").alias("location_id")).agg(
        F.count(F.lit(1)).alias("n")
    )


def second_index(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-free clock value."""
    return minute_index(ts) * F.lit(60) + F.second(ts).cast("bigint")


FRESHNESS_WARN_SECONDS = 86_400
FRESHNESS_ERROR_SECONDS = 172_800


def check_source_freshness(sources: dict[str, tuple[DataFrame, str]], as_of: str,
                           warn_after: int = FRESHNESS_WARN_SECONDS,
                           error_after: int = FRESHNESS_ERROR_SECONDS) -> DataFrame:
    """Age of the newest pickup of each source against as_of, with a status.

    sources maps a source name to (table, its pickup time column).
    """
    rows = [
        df.agg(F.max(F.col(ts_col)).alias("max_loaded_at")).select(
            F.lit(name).alias("source"), "max_loaded_at"
        )
        for name, (df, ts_col) in sources.items()
    ]
    ages = reduce(DataFrame.unionByName, rows).withColumn(
        "age_seconds", second_index(ntz(as_of)) - second_index(F.col("max_loaded_at"))
    )
    return ages.withColumn(
        "status",
        F.when(F.col("age_seconds") > error_after, "error")
        .when(F.col("age_seconds") > warn_after, "warn")
        .otherwise("pass"),
    )


@dataclass(frozen=True)
class Check:
    """One declared check: model.column must pass check_name."""

    model: str
    column: str
    check: str
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None
    severity: str = "error"


def _failures(tables: dict[str, DataFrame], checks: list[Check]) -> list[DataFrame]:
    """One small (model, column_name, check_name, failures) frame per table and pass.

    NULLs, accepted values and relationships of a table are counted in one
    pass, repeated values in one more for each unique column.
    """
    parts: list[DataFrame] = []
    for model in dict.fromkeys(c.model for c in checks):
        df, counts, names = tables[model], [], []
        for i, c in enumerate(c for c in checks if c.model == model):
            value = F.col(c.column)
            if c.check == UNIQUE:
                repeated = check_unique(tables[model], c.column).agg(F.count(F.lit(1)).alias("failures"))
                parts.append(repeated.select(F.lit(model).alias("model"), F.lit(c.column).alias("column_name"),
                                             F.lit(UNIQUE).alias("check_name"), "failures"))
                continue
            if c.check == NOT_NULL:
                count = F.count_if(value.isNull())
            elif c.check == ACCEPTED:
                count = F.count_distinct(F.when(~value.isin(list(c.values)), value))
            else:
                known = broadcast_if_small(
                    tables[c.parent].select(F.col(c.parent_field).alias(f"_parent_{i}")).distinct())
                df = df.join(known, F.col(c.column) == F.col(f"_parent_{i}"), "left")
                count = F.count_if(value.isNotNull() & F.col(f"_parent_{i}").isNull())
            counts.append(count.alias(f"_{i}"))
            names.append(F.struct(F.lit(c.column).alias("column_name"), F.lit(c.check).alias("check_name"),
                                  F.col(f"_{i}").alias("failures")))
        if counts:
            parts.append(df.agg(*counts).select(F.lit(model).alias("model"), F.inline(F.array(*names))))
    return parts


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """(model, column_name, check_name, failures, status) for each check.

    Status is 'pass' with no failure, else the check's severity ('warn' or 'error').
    """
    severity = {(c.model, c.column, c.check): c.severity for c in checks}
    result = reduce(DataFrame.unionByName, _failures(tables, checks))
    sev = None
    for (model, column, check), level in severity.items():
        if level == "error":
            continue
        cond = (F.col("model") == model) & (F.col("column_name") == column) & (F.col("check_name") == check)
        sev = F.when(cond, F.lit(level)) if sev is None else sev.when(cond, F.lit(level))
    level = F.lit("error") if sev is None else sev.otherwise(F.lit("error"))
    return result.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(level)
    )


def _trip_checks(model: str) -> list[Check]:
    return [
        *[Check(model, c, NOT_NULL) for c in
          ("trip_id", "vendor_id", "taxi_type", "pickup_datetime", "total_amount")],
        # Ties of the earliest dropoff survive cleaning, so a repeated trip id
        # is reported but does not block the build.
        Check(model, "trip_id", UNIQUE, severity="warn"),
        Check(model, "taxi_type", ACCEPTED, values=("green", "yellow")),
    ]


# The warehouse's 31 declared checks.
WAREHOUSE_CHECKS: list[Check] = [
    Check("payment_type_lookup", "payment_type", NOT_NULL),
    Check("payment_type_lookup", "payment_type", UNIQUE),
    *_trip_checks("clean_trips"),
    Check("dim_zones", "location_id", NOT_NULL),
    Check("dim_zones", "location_id", UNIQUE),
    Check("dim_vendors", "vendor_id", NOT_NULL),
    Check("dim_vendors", "vendor_id", UNIQUE),
    Check("dim_payment_type", "payment_type_id", NOT_NULL),
    Check("dim_payment_type", "payment_type_id", UNIQUE),
    Check("dim_payment_type", "payment_type_id", ACCEPTED, values=(0, 1, 2, 3, 4, 5, 6)),
    *_trip_checks("fact_trips"),
    Check("fact_trips", "pickup_location_id", RELATIONSHIPS, parent="dim_zones",
          parent_field="location_id"),
    Check("fact_trips", "dropoff_location_id", RELATIONSHIPS, parent="dim_zones",
          parent_field="location_id"),
    *[Check("monthly_revenue", c, NOT_NULL) for c in
      ("revenue_month", "pickup_location_id", "taxi_type", "total_trips")],
    Check("monthly_revenue", "taxi_type", ACCEPTED, values=("green", "yellow")),
    Check("monthly_revenue", "pickup_location_id", RELATIONSHIPS, parent="dim_zones",
          parent_field="location_id"),
]


def checks_for(model: str) -> list[Check]:
    return [c for c in WAREHOUSE_CHECKS if c.model == model]


def failed_checks(fact: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """The fact with failed_checks, the sorted names of the error checks that each row fails.

    Repeated trip ids are a warning of the whole table and never a row's fault.
    """
    checks = [c for c in checks_for("fact_trips") if c.severity == "error"]
    df, failures = fact, []
    for i, c in enumerate(checks):
        value = F.col(c.column)
        if c.check == NOT_NULL:
            failed = value.isNull()
        elif c.check == ACCEPTED:
            failed = value.isNotNull() & ~value.isin(list(c.values))
        else:
            known = broadcast_if_small(zone_lookup.select(F.col("LocationID").alias(f"_known_{i}")).distinct())
            df = df.join(known, value == F.col(f"_known_{i}"), "left")
            failed = value.isNotNull() & F.col(f"_known_{i}").isNull()
        failures.append(F.when(failed, F.lit(f"{c.column} {c.check}")))
    return df.select(*fact.columns, F.array_sort(F.array_compact(F.array(*failures))).alias("failed_checks"))
