"""Approximate answers from mergeable sketches.

HyperLogLog++ and quantile sketches are built per task and merged, so the
memory per group is fixed however many trips a month holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import month_bucket
from tripyard.schemas import IDENTITY_KEY

# Relative standard deviation of the distinct-count sketch; 1 % keeps every
# estimate well inside a 5 % tolerance.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_trip_identities(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct trip identities per pickup month and service.

    The identity is counted as one struct, so a NULL part is a value.
    """
    return trips.groupBy(
        month_bucket(F.col("pickup_datetime")).alias("month"), "taxi_type"
    ).agg(
        F.approx_count_distinct(F.struct(*IDENTITY_KEY), rsd).cast("double").alias("approx_identities")
    )


def approx_trip_duration_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of trip duration per month and service."""
    q = F.percentile_approx(F.col("trip_duration_minutes"), [0.5, 0.9], accuracy)
    return (
        fact.where(F.col("trip_duration_minutes").isNotNull())
        .groupBy(month_bucket(F.col("pickup_datetime")).alias("month"), "taxi_type")
        .agg(q.alias("_q"))
        .select("month", "taxi_type", F.col("_q")[0].cast("double").alias("p50"),
                F.col("_q")[1].cast("double").alias("p90"))
    )
