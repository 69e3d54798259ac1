"""What a table must look like before it is written, and looking after its folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table is stored at path."""
    try:
        spark.read.parquet(path).schema
    except Exception as exc:  # an absent or empty folder cannot be read
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
    return True


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller itself made in this run, in whatever store it is."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


class ContractError(ValueError):
    """A table's columns do not match its declared contract."""


def contract_violations(df: DataFrame, declared: T.StructType) -> list[str]:
    """Missing, extra and retyped columns of df against the declared schema.

    Names are compared case-insensitively and order-insensitively; nullability
    is ignored.
    """
    actual = {f.name.lower(): f.dataType for f in df.schema.fields}
    wanted = {f.name.lower(): f.dataType for f in declared.fields}
    problems = [f"missing column {n}" for n in wanted if n not in actual]
    problems += [f"extra column {n}" for n in actual if n not in wanted]
    problems += [
        f"column {n} is {actual[n].simpleString()}, declared {t.simpleString()}"
        for n, t in wanted.items()
        if n in actual and actual[n] != t
    ]
    return problems


def enforce_contract(df: DataFrame, declared: T.StructType) -> DataFrame:
    """df with its columns in declared order, or ContractError; nothing is cast or dropped."""
    problems = contract_violations(df, declared)
    if problems:
        raise ContractError("; ".join(problems))
    return df.select(*[f.name for f in declared.fields])
