"""Staging: typed, renamed trip layouts from the raw feeds, and their union.

Staging keeps every raw row (repeats and reversals included) except those
without a vendor or dispatching base; cleaning happens later, across all
monthly files at once, because a trip's rows can arrive in different files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import to_int, to_money
from tripyard.schemas import TRIP_COLUMNS, TRIP_NAMES

# Raw source of each staged meter column shared by green and yellow.
_SHARED_RAW = {
    "vendor_id": "VendorID",
    "rate_code_id": "RatecodeID",
    "pickup_location_id": "PULocationID",
    "dropoff_location_id": "DOLocationID",
    "store_and_fwd_flag": "store_and_fwd_flag",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "fare_amount": "fare_amount",
    "extra": "extra",
    "mta_tax": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "improvement_surcharge": "improvement_surcharge",
    "total_amount": "total_amount",
    "payment_type": "payment_type",
}
_TYPES = dict(TRIP_COLUMNS)


def _staged(name: str, raw: str):
    dtype = _TYPES[name]
    col = F.col(raw)
    if dtype == "int":
        return to_int(col).alias(name)
    if dtype.startswith("decimal"):
        return to_money(col).alias(name)
    return col.alias(name)


def stage_green(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Green meter records in the 20-column trip layout, rows without a vendor dropped; `keep` names raw columns to add."""
    sources = {
        **_SHARED_RAW,
        "pickup_datetime": "lpep_pickup_datetime",
        "dropoff_datetime": "lpep_dropoff_datetime",
        "trip_type": "trip_type",
        "ehail_fee": "ehail_fee",
    }
    cols = [F.lit("green").alias("taxi_type")]
    cols += [_staged(name, sources[name]) for name in TRIP_NAMES[1:]]
    return raw.where(F.col("VendorID").isNotNull()).select(*cols, *keep)


# Staged yellow ends with these four columns, in this order, unlike green.
YELLOW_TAIL = ["improvement_surcharge", "total_amount", "payment_type", "ehail_fee"]


def stage_yellow(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Yellow meter records in the trip layout, with yellow's constants; `keep` names raw columns to add.

    Yellow has no trip type or e-hail fee, so trip_type is 1 and ehail_fee the
    integer 0; the column order ends improvement_surcharge, total_amount,
    payment_type, ehail_fee, which only matters to a union by position.
    """
    sources = {
        **_SHARED_RAW,
        "pickup_datetime": "tpep_pickup_datetime",
        "dropoff_datetime": "tpep_dropoff_datetime",
    }
    head = [n for n in TRIP_NAMES[1:] if n not in YELLOW_TAIL]
    cols = [F.lit("yellow").alias("taxi_type")]
    for name in head:
        if name == "trip_type":
            cols.append(F.lit(1).cast("int").alias("trip_type"))
        else:
            cols.append(_staged(name, sources[name]))
    cols += [_staged(n, sources[n]) for n in YELLOW_TAIL[:3]]
    cols.append(F.lit(0).cast("int").alias("ehail_fee"))
    return raw.where(F.col("VendorID").isNotNull()).select(*cols, *keep)


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire dispatch records, typed and renamed, rows without a base dropped."""
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.lit("fhv").alias("taxi_type"),
        F.col("dispatching_base_num"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        to_int(F.col("PUlocationID")).alias("pickup_location_id"),
        to_int(F.col("DOlocationID")).alias("dropoff_location_id"),
        F.col("SR_Flag").cast("string").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


def union_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow trips as one bag, columns matched by name.

    Every yellow value lands in its own column; yellow's integer e-hail fee
    becomes decimal 0.000. This is the input of all cleaning and reporting.
    """
    yellow_aligned = yellow.select(
        *[F.col(name).cast(dtype).alias(name) for name, dtype in TRIP_COLUMNS]
    )
    return green.select(*TRIP_NAMES).unionByName(yellow_aligned)


def union_trips_positional(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow matched by column position, under green's names.

    Reproduces a union written as two `select *`: for yellow rows the last
    four columns shift, so ehail_fee holds the improvement surcharge,
    improvement_surcharge the total, total_amount the payment code and
    payment_type the constant 0. Kept to measure that misalignment.
    """
    shifted = yellow.select(
        *[F.col(c).cast(_TYPES[name]).alias(name) for c, name in zip(yellow.columns, TRIP_NAMES)]
    )
    return green.select(*TRIP_NAMES).union(shifted)
