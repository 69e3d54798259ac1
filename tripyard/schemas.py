"""Column layouts, key sets and declared output schemas of the trip warehouse.

Every layout is written down once here and shared by staging, cleaning, the
marts and the data checks, so a column added or retyped in one place cannot
silently drift from the others.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = "decimal(18,3)"
MONEY_TOTAL = "decimal(38,3)"

# Names of the stored raw tables, one per service.
RAW_TABLES = {
    "green": "green_tripdata",
    "yellow": "yellow_tripdata",
    "fhv": "fhv_tripdata",
}
# Pickup time column of each raw table.
RAW_PICKUP_COLUMN = {
    "green": "lpep_pickup_datetime",
    "yellow": "tpep_pickup_datetime",
    "fhv": "pickup_datetime",
}
ZONE_TABLE = "zone_lookup"
PAYMENT_TABLE = "payment_type_lookup"
LANDED_FILES_TABLE = "landed_files"

# The eight charge columns of a meter record, in their staged order.
CHARGE_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
]

# Staged green layout; also the layout of the combined (unioned) trips.
TRIP_COLUMNS = [
    ("taxi_type", "string"),
    ("vendor_id", "int"),
    ("rate_code_id", "int"),
    ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("passenger_count", "int"),
    ("trip_distance", MONEY),
    ("trip_type", "int"),
    ("fare_amount", MONEY),
    ("extra", MONEY),
    ("mta_tax", MONEY),
    ("tip_amount", MONEY),
    ("tolls_amount", MONEY),
    ("ehail_fee", MONEY),
    ("improvement_surcharge", MONEY),
    ("total_amount", MONEY),
    ("payment_type", "int"),
]
TRIP_NAMES = [name for name, _ in TRIP_COLUMNS]

# Cleaned trips: the trip id first, the payment label last.
CLEAN_NAMES = (
    ["trip_id", "vendor_id", "taxi_type", "rate_code_id", "pickup_location_id",
     "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
     "passenger_count", "trip_distance", "trip_type"]
    + CHARGE_COLUMNS
    + ["payment_type", "payment_type_description"]
)

# The trip fact: cleaned trips with zone names and the duration in minutes.
FACT_NAMES = (
    ["trip_id", "vendor_id", "taxi_type", "rate_code_id",
     "pickup_location_id", "pickup_borough", "pickup_zone",
     "dropoff_location_id", "dropoff_borough", "dropoff_zone",
     "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
     "trip_distance", "trip_type", "trip_duration_minutes"]
    + CHARGE_COLUMNS
    + ["payment_type", "payment_type_description"]
)

# The four notions of "the same trip" used across the warehouse.
# A trip identity: the grain that cleaning reduces to one trip.
IDENTITY_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "taxi_type"]
# Rows that look alike to a duplicate investigation.
DUPLICATE_KEY = [
    "vendor_id", "pickup_datetime", "dropoff_datetime",
    "pickup_location_id", "dropoff_location_id", "total_amount",
]
# The seven-column group of the void flag; it leaves the service out.
VOID_KEY = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
    "dropoff_location_id", "passenger_count", "trip_distance",
]
# Columns hashed, in this order, into a row's content fingerprint.
FINGERPRINT_COLUMNS = VOID_KEY + ["fare_amount", "tip_amount", "total_amount", "payment_type"]

# Grain of the monthly revenue mart.
MONTHLY_GRAIN = ["revenue_month", "pickup_location_id", "pickup_zone", "pickup_borough", "taxi_type"]


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def data_type(ddl: str) -> T.DataType:
    """Spark type of a short type name such as 'int' or 'decimal(18,3)'."""
    if ddl.startswith("decimal("):
        precision, scale = ddl[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[ddl]


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    """Build a nullable StructType from (name, type name) pairs."""
    return T.StructType([T.StructField(name, data_type(dtype), True) for name, dtype in columns])


# Declared columns of the monthly revenue mart; publishing checks against this.
MONTHLY_REVENUE_COLUMNS = [
    ("revenue_month", "date"),
    ("pickup_location_id", "int"),
    ("pickup_zone", "string"),
    ("pickup_borough", "string"),
    ("taxi_type", "string"),
    ("total_trips", "bigint"),
    ("total_revenue", MONEY_TOTAL),
    ("total_fare_amount", MONEY_TOTAL),
    ("total_extra", MONEY_TOTAL),
    ("total_mta_tax", MONEY_TOTAL),
    ("total_tip_amount", MONEY_TOTAL),
    ("total_tolls_amount", MONEY_TOTAL),
    ("total_improvement_surcharge", MONEY_TOTAL),
    ("avg_revenue_per_trip", "double"),
    ("avg_fare_amount", "double"),
    ("avg_tip_amount", "double"),
    ("avg_trip_distance", "double"),
    ("avg_trip_duration_minutes", "double"),
    ("avg_passenger_count", "double"),
    ("total_distance", MONEY_TOTAL),
    ("total_passengers", "bigint"),
]

# Raw column types of each service's monthly files, as landed.
RAW_YELLOW_COLUMNS = [
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("RatecodeID", "bigint"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "bigint"),
    ("congestion_surcharge", "double"),
]
RAW_GREEN_COLUMNS = [
    ("VendorID", "bigint"),
    ("lpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("RatecodeID", "bigint"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "bigint"),
    ("trip_type", "bigint"),
    ("congestion_surcharge", "double"),
]
RAW_FHV_COLUMNS = [
    ("dispatching_base_num", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropOff_datetime", "timestamp_ntz"),
    ("PUlocationID", "double"),
    ("DOlocationID", "double"),
    ("SR_Flag", "bigint"),
    ("Affiliated_base_number", "string"),
]
RAW_COLUMNS = {"green": RAW_GREEN_COLUMNS, "yellow": RAW_YELLOW_COLUMNS, "fhv": RAW_FHV_COLUMNS}

ZONE_SEED_COLUMNS = [
    ("LocationID", "int"),
    ("Borough", "string"),
    ("Zone", "string"),
    ("service_zone", "string"),
]
PAYMENT_SEED_COLUMNS = [
    ("payment_type", "int"),
    ("description", "string"),
]
