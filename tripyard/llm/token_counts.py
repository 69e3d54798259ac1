"""Count the tokens of each document in flat token files that have no index.

Such a file is one array of ids in which an end id closes each document. It is
read in blocks; each block is searched for the end id as a whole, and a running
maximum over the blocks of a file finds where a document began that an earlier
block left open.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def read_range(path: str, offset: int, size: int) -> bytes:
    """Bytes of a file in any store that Arrow opens by its URI."""
    if path.startswith("file:"):
        path = "file:///" + path[5:].lstrip("/")
    store, name = fs.FileSystem.from_uri(quote(path, safe="/:@"))
    with store.open_input_file(name) as file:
        return file.read_at(size, offset)


def count_tokens(spark: SparkSession, folder: str, end_id: int, id_bytes: int = 2,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document of every file in `folder`: file, document, start, n_tokens, ended.

    Ids are little-endian numbers of `id_bytes` bytes. document counts from 0
    in its file and start is the place of its first id there. n_tokens counts
    the end id; ids after the last end id form a document that has not ended.
    Two end ids in a row enclose a document of one token. An empty file gives
    no rows. A file whose size is no multiple of `id_bytes` is an error.
    """
    step = block_bytes // id_bytes * id_bytes
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    blocks = files.select("path", F.expr(
        f"if(length % {id_bytes} = 0, length, bigint(raise_error(concat('not a whole number of ids: ', path))))")
        .alias("length")).select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(step)))
                                 .alias("offset"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, offset in zip(*(batch.column(c).to_pylist() for c in ("path", "length", "offset"))):
                ids = np.frombuffer(read_range(path, offset, min(step, length - offset)), f"<u{id_bytes}")
                ends = np.flatnonzero(ids == end_id) + offset // id_bytes
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([path]), "offset": pa.array([offset], pa.int64()),
                    "total": pa.array([length // id_bytes], pa.int64()), "ends": pa.array([ends], pa.list_(pa.int64()))})

    # Blocks are dealt out by place, so that one large file is read by many tasks.
    found = blocks.repartition("path", "offset").mapInArrow(search, "file string, offset bigint, total bigint, ends array<bigint>")
    # The file's end closes what the last end id leaves open.
    last = F.element_at("ends", -1)
    closes = F.lead("offset").over(Window.partitionBy("file").orderBy("offset")).isNull()
    before = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    size = F.size("ends")
    stitched = found.select(
        "file", "total", "ends", closes.alias("closes"),
        F.coalesce(F.max(F.when(size > 0, last)).over(before), F.lit(-1)).alias("open"),
        F.coalesce(F.sum(size).over(before), F.lit(0)).alias("earlier"))
    whole = stitched.withColumn("stops", F.when(
        F.col("closes") & (F.greatest(F.when(size > 0, last), F.col("open")) < F.col("total") - 1),
        F.concat("ends", F.array(F.col("total") - 1))).otherwise(F.col("ends")))
    documents = whole.select("file", "open", "earlier", size.alias("ended_here"), "stops", F.posexplode("stops").alias("n", "stop"))
    start = F.when(F.col("n") == 0, F.col("open")).otherwise(F.expr("stops[n - 1]")) + 1
    return documents.select("file", (F.col("earlier") + F.col("n")).cast("bigint").alias("document"),
                            start.alias("start"), (F.col("stop") - start + 1).alias("n_tokens"),
                            (F.col("n") < F.col("ended_here")).alias("ended"))
