"""Scanning Parquet files whose schemas drift from month to month.

A column may be missing from older files, or stored with another type in
newer ones. Spark's schema merging refuses a bigint that became a double, so
files are grouped by their own schema, each group is read in one scan and
cast to the declared types, and the groups are unioned by name with absent
columns as NULL.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.schemas import data_type
from tripyard.sources.files import group_files, list_files, open_file


def read_columns(path: str) -> str:
    """Names and types of a Parquet file's columns, from its footer, as a JSON list."""
    import pyarrow.parquet as pq

    with open_file(path) as file:
        return json.dumps([(f.name, str(f.type)) for f in pq.read_schema(file)])


def read_drifting_parquet(spark: SparkSession, paths: str | list[str],
                          columns: list[tuple[str, str]]) -> DataFrame:
    """Rows of all Parquet files under paths, columns aligned by name and cast to the declared types.

    Casting a widened column back (a double holding whole numbers to bigint)
    keeps every value. Tasks read the footers that group the files.
    """
    parts = []
    for kind, files in group_files(list_files(spark, paths, "*.parquet"), read_columns).items():
        present = {name.lower() for name, _ in json.loads(kind)}
        parts.append(
            spark.read.parquet(*files).select(*[
                (F.col(name) if name.lower() in present else F.lit(None)).cast(data_type(dtype)).alias(name)
                for name, dtype in columns
            ])
        )
    return reduce(DataFrame.unionByName, parts)
