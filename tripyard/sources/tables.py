"""Read the stored raw tables and lookups of one warehouse folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripyard import schemas
from tripyard.sources.sinks import table_exists


#: Compressed size of the metered feeds beyond which their exceptional rows are parted from the others first.
LARGE_BYTES = 64 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` stored in `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class TripSources:
    """The raw trip tables and lookups a warehouse is built from, each opened when it is first used."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def green(self) -> DataFrame:
        return self.raw_table("green")

    @cached_property
    def yellow(self) -> DataFrame:
        return self.raw_table("yellow")

    @cached_property
    def fhv(self) -> DataFrame:
        return self.raw_table("fhv")

    @cached_property
    def zones(self) -> DataFrame:
        return read_table(self.spark, self.folder, schemas.ZONE_TABLE)

    @cached_property
    def payments(self) -> DataFrame:
        return read_table(self.spark, self.folder, schemas.PAYMENT_TABLE)

    def raw_table(self, service: str) -> DataFrame:
        return read_table(self.spark, self.folder, schemas.RAW_TABLES[service])

    def raw(self, service: str) -> DataFrame:
        return {"green": lambda: self.green, "yellow": lambda: self.yellow, "fhv": lambda: self.fhv}[service]()

    @cached_property
    def large(self) -> bool:
        """Whether the metered feeds are so large that cleaning should leave ordinary rows where they are read."""
        total = 0
        for service in ("green", "yellow"):
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                f"{self.folder.rstrip('/')}/{schemas.RAW_TABLES[service]}.parquet")
            store = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            total += store.getContentSummary(path).getLength() if store.exists(path) else 0
        return total > LARGE_BYTES

    def present(self) -> dict[str, DataFrame | None]:
        """The raw table of each service, None where the folder has none."""
        return {service: self.raw(service) if table_exists(self.spark, f"{self.folder.rstrip('/')}/{name}.parquet") else None
                for service, name in schemas.RAW_TABLES.items()}
