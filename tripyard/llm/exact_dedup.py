"""Find documents with equal text, whatever their length, and say which one stays.

Texts are hashed chunk by chunk with a polynomial whose hashes combine: the
hash of two joined pieces follows from the hashes and the second length. Texts
of equal length and fingerprint are then compared with the one that stays,
chunk by chunk, so a collision never joins different texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.storage import stored

PRIME = (1 << 31) - 1
BASES = (1_000_003, 754_974_721 % PRIME)
CHUNK_BYTES = 1 << 16
#: Stands for a missing doc_id, which is below all others.
NO_ID = -(1 << 63)

_POWERS: list[np.ndarray] = []


def _powers() -> list[np.ndarray]:
    """For each base, its powers from CHUNK_BYTES - 1 down to 0."""
    if not _POWERS:
        for base in BASES:
            values = [1]
            for _ in range(CHUNK_BYTES - 1):
                values.append(values[-1] * base % PRIME)
            _POWERS.append(np.array(values[::-1], np.int64))
    return _POWERS


def chunk_print(chunk: np.ndarray) -> tuple[int, ...]:
    """The hash of at most CHUNK_BYTES bytes under each base."""
    data = chunk.astype(np.int64) + 1  # a leading zero byte counts
    return tuple(int(np.dot(data, powers[CHUNK_BYTES - len(data):])) % PRIME for powers in _powers())


def join_prints(left: tuple[int, ...], right: tuple[int, ...], right_bytes: int) -> tuple[int, ...]:
    """The hash of two pieces put together: the left one is shifted by the length of the right one."""
    return tuple((a * pow(base, right_bytes, PRIME) + b) % PRIME for a, b, base in zip(left, right, BASES))


def text_print(data: bytes) -> int:
    """One number for a whole text, combined from its chunks."""
    whole, array = (0,) * len(BASES), np.frombuffer(data, np.uint8)
    for start in range(0, len(array), CHUNK_BYTES):
        chunk = array[start:start + CHUNK_BYTES]
        whole = join_prints(whole, chunk_print(chunk), len(chunk))
    return whole[0] << 31 | whole[1]


def _prints(docs: DataFrame, with_text: bool) -> DataFrame:
    """doc_id, size, print and text_sha256 of each normalised text, and its bytes if asked for."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode("utf-8", "surrogatepass").lower() for t in batch.column("text")]
            columns = {
                "doc_id": batch.column("doc_id"), "size": pa.array(map(len, texts), pa.int64()),
                "print": pa.array(map(text_print, texts), pa.int64()),
                "text_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())}
            if with_text:
                columns["data"] = pa.array(texts, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(rows, "doc_id bigint, size bigint, print bigint, text_sha256 string"
                           + ", data binary" * with_text)


def _strays(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests of texts that share length and fingerprint with the text that stays but differ from it."""
    members = _prints(docs, with_text=True).join(groups, ["size", "print"]).where("size > 0")
    chunks = stored(members.select(
        "size", "print", "text_sha256", (F.col("doc_id") == F.col("keep_id")).alias("stays"),
        F.posexplode(F.expr(f"transform(sequence(0, (size - 1) div {CHUNK_BYTES}), "
                            f"i -> substring(data, cast(i * {CHUNK_BYTES} + 1 as int), {CHUNK_BYTES}))"))
        .alias("n", "chunk")), "compared-chunks")
    kept = chunks.where("stays").dropDuplicates(["size", "print", "n"]).select(
        "size", "print", "n", F.col("chunk").alias("kept_chunk"))
    return (chunks.join(stored(kept, "kept-chunks"), ["size", "print", "n"])
            .where(F.col("chunk") != F.col("kept_chunk"))
            .select("size", "print", "text_sha256", F.lit(True).alias("stray")).distinct())


def equal_texts(docs: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id, keep_id, group_size, kept, text_sha256.

    docs has doc_id and text; other columns are ignored. Texts are equal when
    they are identical after A-Z are lowered; a null text equals an empty one.
    The row with the largest doc_id of a group stays (one of them, if rows
    share that doc_id; a null doc_id is below all others). text_sha256 digests
    the lowered text.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text")
    prints = stored(_prints(docs, with_text=False).withColumn("row", F.monotonically_increasing_id()), "prints")
    alike = prints.groupBy("size", "print").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    strays = stored(_strays(docs, stored(alike.where("n > 1").drop("n"), "alike")), "strays")

    # A stray forms a group with the texts of its own digest.
    rows = prints.join(strays, ["size", "print", "text_sha256"], "left").withColumn(
        "apart", F.when(F.col("stray"), F.col("text_sha256")).otherwise(F.lit("")))
    key = ["size", "print", "apart"]
    groups = stored(rows.groupBy(*key).agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                           F.count("*").alias("group_size")), "equal-groups")
    known = lambda c: F.when(c != NO_ID, c)
    return rows.join(groups, key).select(
        known(F.col("doc_id")).alias("doc_id"), known(F.col("keep.doc_id")).alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
