"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a trip job wants from any session it runs in; they only change
# how Spark plans, never what a query returns.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "tripyard",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests; on a cluster, use the cluster's own."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Read from spark.checkpoint.dir, or from a checkpoint folder already set on
    the context. Only when neither exists and the session runs on one machine,
    as in a local test, a fresh folder is made and set as the context's
    checkpoint folder (the setting itself cannot change once the session
    runs). On a cluster that would be a different folder on every machine, so
    there a missing setting is an error.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripyard-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def warehouse_dir(spark: SparkSession, source_folder: str) -> str:
    """Folder under the shared folder holding the tables built from one source folder."""
    whole = source_folder.rstrip("/")
    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", whole):  # a URI names the same folder from everywhere
        whole = os.path.abspath(source_folder)
    tag = hashlib.sha1(whole.encode()).hexdigest()[:10]
    name = os.path.basename(whole) or "root"
    return f"{shared_dir(spark)}/warehouse/{name}-{tag}"
