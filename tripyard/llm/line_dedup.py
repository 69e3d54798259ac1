"""Remove lines that many documents repeat, keeping each in one document.

Two Bloom filters, one for hashes seen once and one for hashes seen again, are
built in slices over all lines. Only lines the second filter knows are
shuffled; exact counts of their digests decide. A filter too small for its
input lets more lines through to the count and never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.storage import stored

BLANKS = " \t\n\v\f\r"
#: Bits of each filter; 16 MiB serve about twenty million different long lines.
FILTER_BITS = 1 << 27
#: Bits of one slice, which one task can hold many of.
SLICE_BITS = 1 << 21
#: Stands for a missing doc_id, which is below all others.
NO_ID = -(1 << 63)


def line_digests(text: str, shortest: int) -> list[bytes | None]:
    """A 16-byte digest of each line's key, None where the key is shorter than `shortest` code points."""
    found = []
    for line in text.split("\n"):
        key = line.strip(BLANKS)
        found.append(xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower())  # bytes lower A-Z only
                     if len(key) >= shortest else None)
    return found


def _slots(digests: list[bytes], bits: int) -> np.ndarray:
    """The two filter places of each digest."""
    return (np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2) % np.uint64(bits)).astype(np.int64)


def repeated_filter(docs: DataFrame, shortest: int, bits: int) -> bytes:
    """The filter of hashes seen in more than one document, as a bit string of `bits` bits."""
    width = min(SLICE_BITS, bits)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for text in batch.column("text"):
                digests += {d for d in line_digests(text.as_py() or "", shortest) if d}
            if digests:
                place, times = np.unique(_slots(digests, bits), return_counts=True)
                place = np.repeat(place, np.minimum(times, 2))  # a third sighting adds nothing
                cuts = np.flatnonzero(np.diff(place // width)) + 1
                parts = np.split(place, cuts)
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array([int(p[0] // width) for p in parts], pa.int32()),
                    "places": pa.array([(p % width).astype("<u4").tobytes() for p in parts], pa.binary())})

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (pair for batch in batches for pair in zip(batch.column("slice").to_pylist(), batch.column("places")))
        for part, group in groupby(rows, key=lambda pair: pair[0]):  # sorted, so that one slice is held at a time
            once, again = np.zeros(width, bool), np.zeros(width, bool)
            for _, places_of in group:
                place = np.frombuffer(places_of.as_py(), "<u4")
                again[place[1:][place[1:] == place[:-1]]] = True
                again[place[once[place]]] = True
                once[place] = True
            yield pa.RecordBatch.from_pydict({"slice": pa.array([part], pa.int32()),
                                              "bits": pa.array([np.packbits(again).tobytes()], pa.binary())})

    slices = (docs.select("text").mapInArrow(places, "slice int, places binary").repartition("slice")
              .sortWithinPartitions("slice").mapInArrow(merged, "slice int, bits binary"))
    whole = bytearray(-(-bits // 8))
    for part, content in slices.toLocalIterator():  # `bits` in all, at any input size
        whole[part * width // 8: part * width // 8 + len(content)] = content
    return bytes(whole)


def suspected_lines(docs: DataFrame, shortest: int, bits: int) -> DataFrame:
    """(line, doc_id) for each document and line key that the filter of repeats knows."""
    known = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, shortest, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats = np.frombuffer(known.value, np.uint8)
        for batch in batches:
            digests, owners = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = {d for d in line_digests(text.as_py() or "", shortest) if d}
                digests += own
                owners += [doc_id] * len(own)
            if digests:
                slot = _slots(digests, bits)
                hit = ((repeats[slot >> 3] >> (7 - (slot & 7))) & 1).all(1)
                chosen = np.flatnonzero(hit)
                yield pa.RecordBatch.from_pydict({
                    "line": pa.array([digests[i] for i in chosen], pa.binary()),
                    "doc_id": pa.array([owners[i] for i in chosen], pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(suspects, "line binary, doc_id bigint")


def drop_repeated_lines(docs: DataFrame, least_documents: int = 3, shortest: int = 20,
                        filter_bits: int = FILTER_BITS) -> DataFrame:
    """Every row of docs with repeated lines taken out of its text, and n_lines and n_dropped.

    A line's key is the line without blanks at its ends, A-Z in lower case. A
    key of at least `shortest` code points found in at least `least_documents`
    documents stays only in the document with the largest doc_id. The other
    columns of docs are returned as they are; columns named n_lines or
    n_dropped are replaced. A null text stays null and counts one line. Rows
    count as documents of their own even if they share a doc_id, and are then
    treated alike; a null doc_id is below all others.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    docs = docs.select(*kept)
    ids = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text")
    suspects = stored(suspected_lines(ids, shortest, filter_bits), "suspected-lines")
    repeated = stored(suspects.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
                      .where(F.col("n") >= least_documents).select("line", "keeper"), "repeated-lines")
    # Both sides are stored, so that a line found in very many documents is split between tasks.
    losses = (suspects.join(repeated, "line").where(F.col("doc_id") != F.col("keeper"))
              .groupBy(F.col("doc_id").alias("__owner")).agg(F.collect_set("line").alias("__lost")))
    joined = docs.join(losses, F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)) == F.col("__owner"), "left")

    @F.pandas_udf("text string, n_dropped bigint")
    def without(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, lost):
            if gone is None:
                rows.append((None, 0))
                continue
            gone, lines = set(gone), text.split("\n")
            rest = [line for line, digest in zip(lines, line_digests(text, shortest)) if digest not in gone]
            rows.append(("\n".join(rest), len(lines) - len(rest)))
        return pd.DataFrame(rows, columns=["text", "n_dropped"])

    # Texts that lose nothing stay out of Python: a null is sent in their place.
    loses = F.col("__lost").isNotNull()
    cleaned = joined.withColumn("__new", without(F.when(loses, F.col("text")), F.col("__lost")))
    text = F.col("text")
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return cleaned.select(
        *[F.when(loses, F.col("__new.text")).otherwise(text).alias("text") if c == "text" else F.col(c) for c in kept],
        (F.coalesce(breaks, F.lit(0)) + 1).cast("bigint").alias("n_lines"), F.col("__new.n_dropped").alias("n_dropped"))
