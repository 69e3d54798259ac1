"""Keeping the monthly revenue mart current while monthly files stream in.

A reversal or a resent record can arrive months after its trip, so a trip's
fate is known only from all of its rows. The stream therefore keeps every
staged row it has seen, and each micro-batch recomputes just the
(service, pickup month) slices its rows fall into: every row of a trip shares
the trip's service and pickup month, so a slice is always cleaned whole.

Storage, under `state_root`:
- `seen/`: staged rows, partitioned by service, pickup month and batch;
- `mart/`: recomputed mart slices, partitioned by batch;
- `slices/`: which slices each batch recomputed.
The current mart takes each slice from the latest batch that recomputed it,
so a slice that became empty disappears. Every write of batch N goes to
batch N's own partitions and is replaced if the batch is replayed after a
failure, so a restart never counts a row twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions import month_bucket
from tripyard.operators import cleaning, dimensions, marts, staging
from tripyard.schemas import RAW_GREEN_COLUMNS, RAW_YELLOW_COLUMNS, struct
from tripyard.sources.sinks import table_exists

SLICE = ["taxi_type", "pickup_month"]


def _raw_stream(spark: SparkSession, folder: str, columns, files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(struct(columns + [("source_file", "string")]))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def _process_batch(batch: DataFrame, batch_id: int, state_root: str, zones: DataFrame,
                   payments: DataFrame) -> None:
    spark = batch.sparkSession
    seen_path = f"{state_root}/seen"
    rows = batch.withColumn("pickup_month", month_bucket(F.col("pickup_datetime"))).withColumn(
        "batch_id", F.lit(batch_id)
    )
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("taxi_type", "pickup_month", "batch_id")
        .parquet(seen_path)
    )
    # The slices of one monthly file: its month, a few late months and junk clocks.
    touched = rows.select(*SLICE).distinct().collect()
    if not touched:
        return
    in_touched = reduce(
        lambda a, b: a | b,
        [(F.col("taxi_type") == r["taxi_type"]) & (F.col("pickup_month") == r["pickup_month"])
         for r in touched],
    )
    seen = spark.read.parquet(seen_path).where(in_touched).drop("pickup_month", "batch_id")
    trips = seen.select(*staging.TRIP_NAMES)
    fact = dimensions.fact_trips(cleaning.clean_trips(trips, payments), zones)
    mart = marts.monthly_revenue(fact).withColumn("batch_id", F.lit(batch_id))
    mart.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch_id"
    ).parquet(f"{state_root}/mart")
    spark.createDataFrame(
        [(r["taxi_type"], r["pickup_month"], batch_id) for r in touched],
        "taxi_type string, pickup_month date, batch_id bigint",
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch_id"
    ).parquet(f"{state_root}/slices")


def start_monthly_revenue_stream(spark: SparkSession, green_folder: str, yellow_folder: str,
                                 zones: DataFrame, payments: DataFrame, state_root: str,
                                 checkpoint: str, files_per_trigger: int = 1,
                                 available_now: bool = True) -> StreamingQuery:
    """Start the stream over the green and yellow monthly Parquet folders."""
    green = staging.stage_green(_raw_stream(spark, green_folder, RAW_GREEN_COLUMNS, files_per_trigger))
    yellow = staging.stage_yellow(_raw_stream(spark, yellow_folder, RAW_YELLOW_COLUMNS, files_per_trigger))
    trips = staging.union_trips(green, yellow)
    writer = (
        trips.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: _process_batch(df, bid, state_root, zones, payments))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_monthly_revenue(spark: SparkSession, state_root: str) -> DataFrame:
    """The mart as of the last finished batch: each slice from its latest recompute."""
    mart_path, slices_path = f"{state_root}/mart", f"{state_root}/slices"
    if not table_exists(spark, mart_path):
        return spark.createDataFrame([], marts.monthly_revenue_schema())
    latest = (
        spark.read.parquet(slices_path)
        .withColumn("_last", F.max("batch_id").over(Window.partitionBy(*SLICE)))
        .where(F.col("batch_id") == F.col("_last"))
        .select(F.col("taxi_type").alias("_t"), F.col("pickup_month").alias("_m"), F.col("batch_id").alias("_b"))
    )
    stored = spark.read.parquet(mart_path)
    current = stored.join(
        latest,
        (stored["taxi_type"] == latest["_t"]) & (stored["revenue_month"] == latest["_m"])
        & (stored["batch_id"] == latest["_b"]),
        "left_semi",
    )
    schema = marts.monthly_revenue_schema()
    return current.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def run_monthly_revenue_stream(spark: SparkSession, green_folder: str, yellow_folder: str,
                               zones: DataFrame, payments: DataFrame, state_root: str,
                               checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Process every file available now, one per trigger, and return the current mart.

    Rerunning with the same checkpoint processes only files that arrived since.
    """
    query = start_monthly_revenue_stream(
        spark, green_folder, yellow_folder, zones, payments, state_root, checkpoint,
        files_per_trigger,
    )
    query.awaitTermination()
    return current_monthly_revenue(spark, state_root)
