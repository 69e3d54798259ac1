"""Pack whole documents into training sequences of a fixed length with little padding.

Documents longer than a sequence are cut into full sequences and a remainder;
no other document is cut. Remainders are counted by length, a cutting
stock plan says which lengths share a sequence, and every piece finds its
sequence from its rank among those of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.cutting_stock import plan_sequences
from tripyard.llm.encoding import BroadcastEncoder, ids_crc32
from tripyard.llm.storage import stored

_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("part", pa.int32()), ("place", pa.int64())])


def cut_documents(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every document: where each starts in it, its length and digest.

    `place` counts the pieces of equal length within the part of the input that one
    task read, so that ranks need no sort.
    """
    shared = docs.sparkSession.sparkContext.broadcast(BroadcastEncoder(definition))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = shared.value.encode, np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.frombuffer(encode(text.as_py()) + end, "<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((doc_id, start, len(piece), ids_crc32(piece), len(ids), part, seen[len(piece)]))
                    seen[len(piece)] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)],
                                                 schema=_PIECES)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        pieces, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, part int, "
                "place bigint")


def pack_documents(docs: DataFrame, definition: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    docs has doc_id and text; other columns are ignored. Each text is encoded
    whole and followed by `end_id`, so a null or empty text gives one piece of
    one id. Rows that repeat are packed as often as they occur; a null doc_id
    is kept. An empty table gives no rows. Returns doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset.
    """
    pieces = stored(cut_documents(docs, definition, end_id, capacity), "pieces")
    spark = docs.sparkSession

    counts = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))

    lengths = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        lengths[length] = n
    # A few rows for each length and pattern, however many documents there are.
    plan = spark.createDataFrame([tuple(vars(share).values()) for share in plan_sequences(lengths)],
                                 "length bigint, from_rank bigint, to_rank bigint, bundle bigint, shift bigint, "
                                 "each bigint, base bigint")

    ranked = pieces.join(firsts, ["length", "part"]).withColumn("rank", F.col("first") + F.col("place"))
    placed = (ranked.join(F.broadcast(plan), "length").where("rank >= from_rank and rank < to_rank")
              .withColumn("sequence_id", F.expr("base + ((rank - from_rank) div bundle + shift) div each")))
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
