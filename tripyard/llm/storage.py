"""Folders for what an operator writes between its steps."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripyard.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name under the cluster's shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet to the shared folder and read again.

    Later steps then start from files that outlive a lost executor, and a step
    used twice is computed once.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file."""
    with open(tokenizer_path(name, folder), encoding="utf-8") as file:
        return file.read()
