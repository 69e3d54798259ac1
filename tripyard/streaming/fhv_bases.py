"""For-hire trips per base and month, maintained while monthly files stream in.

Counts only grow, so this is Spark's own stateful streaming aggregation: the
state store keeps the running totals per (month, base), each micro-batch
emits the groups it changed, and the sink replaces those groups in the stored
table. Replaying a batch after a failure emits the same totals again and
replaces them again, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripyard.operators import fhv, staging
from tripyard.schemas import RAW_FHV_COLUMNS, struct
from tripyard.sources.releases import TableStore

KEY = ["month", "base"]
TABLE = "fhv_base_counts"


def start_fhv_base_stream(spark: SparkSession, fhv_folder: str, table_root: str, checkpoint: str,
                          files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the counts current in a store of their own at table_root."""
    raw = (
        spark.readStream.schema(struct(RAW_FHV_COLUMNS + [("source_file", "string")]))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(fhv_folder)
    )
    counts = fhv.fhv_monthly_trips_by_base(staging.stage_fhv(raw))

    def replace_groups(batch: DataFrame, batch_id: int) -> None:
        with TableStore(spark, table_root).release() as release:
            release.merge(TABLE, batch, KEY, ["month"])

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_groups)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_fhv_base_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored per-base monthly counts, in their declared column order."""
    stored = TableStore(spark, table_root).current()
    if TABLE not in stored:
        return spark.createDataFrame(
            [], "month date, base string, trips bigint, shared_trips bigint, trips_with_pickup_zone bigint"
        )
    return stored.read(TABLE).select("month", "base", "trips", "shared_trips", "trips_with_pickup_zone")


def run_fhv_base_stream(spark: SparkSession, fhv_folder: str, table_root: str, checkpoint: str,
                        files_per_trigger: int = 1) -> DataFrame:
    """Process every file available now, one per trigger, and return the current counts."""
    query = start_fhv_base_stream(spark, fhv_folder, table_root, checkpoint, files_per_trigger)
    query.awaitTermination()
    return current_fhv_base_counts(spark, table_root)
