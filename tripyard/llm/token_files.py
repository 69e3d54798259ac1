"""Documents as token ids in compact files: one long id array, and coded document boundaries.

A file is Parquet with one row per segment. A segment holds the ids of
consecutive documents side by side in two or four bytes each, and the end of
each document in that array as Elias-Fano code. No offset is stored as a
64-bit number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.elias_fano import EliasFano
from tripyard.llm.encoding import encoder, ids_crc32

#: A segment ends with the document that takes its ids past this many bytes.
SEGMENT_BYTES = 4 << 20

SEGMENT_SCHEMA = (
    "part int, part_start bigint, doc_ids array<bigint>, id_bytes int, ids binary, "
    "ends_size bigint, ends_low_bits int, ends_low binary, ends_high binary, ends_samples binary"
)
_SEGMENT_ARROW = pa.schema([
    ("part", pa.int32()), ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("id_bytes", pa.int32()),
    ("ids", pa.binary()), ("ends_size", pa.int64()), ("ends_low_bits", pa.int32()), ("ends_low", pa.binary()),
    ("ends_high", pa.binary()), ("ends_samples", pa.binary())])


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int = 0) -> None:
    """Encode every whole text and write the ids to `folder` in ascending doc_id order.

    docs has doc_id and text; other columns are ignored. A null or empty text
    gives the end id alone. Rows that share a doc_id all stay, ordered by their
    text; a null doc_id comes first. An empty table gives an empty folder of
    files. Texts move to their range of ids before they are encoded, so no
    text is encoded twice.
    """
    dtype = "u2" if _largest_id(definition, end_id) < 1 << 16 else "u4"
    end = np.array([end_id], "<" + dtype).tobytes()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value, dtype).encode
        part, start, doc_ids, arrays, size = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pa.RecordBatch:
            width = len(end)
            ends = EliasFano.encode(np.cumsum([len(a) // width for a in arrays]))
            row = [part, start, doc_ids, width, b"".join(arrays), ends.size, ends.low_bits, ends.low, ends.high,
                   ends.samples]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SEGMENT_ARROW)],
                                              schema=_SEGMENT_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                arrays.append(encode(text.as_py()) + end)
                size += len(arrays[-1])
                if size >= SEGMENT_BYTES:
                    yield segment()
                    start, doc_ids, arrays, size = start + size // len(end), [], [], 0
        if doc_ids:
            yield segment()

    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
               .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text")))
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(folder)


def _largest_id(definition: str, end_id: int) -> int:
    from tokenizers import Tokenizer

    return max(end_id, *Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values())


def segment_documents(row: dict) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """The documents of one segment: doc_id, ids before it in its part, its ids."""
    ends = EliasFano(row["ends_size"], row["ends_low_bits"], row["ends_low"], row["ends_high"],
                     row["ends_samples"]).values()
    ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
    begin = 0
    for doc_id, end in zip(row["doc_ids"], ends):
        yield doc_id, row["part_start"] + begin, ids[begin:end]
        begin = int(end)


def read_documents(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """What the files hold: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and the ids.

    Starts count from the first document of the first file. Without
    `with_ids` the ids stay where they are and only their digest is returned.
    """
    files = spark.read.schema(SEGMENT_SCHEMA).parquet(folder)
    fields = [("doc_id", pa.int64()), ("part", pa.int32()), ("place", pa.int64()), ("n_tokens", pa.int64()),
              ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids
    schema = pa.schema(fields)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = [(d, row["part"], at, len(ids), ids_crc32(ids)) + ((ids.astype("i4"),) if with_ids else ())
                         for d, at, ids in segment_documents(row)]
                columns = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    rows = files.mapInArrow(documents, "doc_id bigint, part int, place bigint, n_tokens bigint, ids_crc32 bigint"
                            + ", ids array<int>" * with_ids)
    # One row per written part: how many ids stand in the parts before it.
    width = F.octet_length("ids") / F.col("id_bytes")
    sizes = files.groupBy("part").agg(F.max(F.col("part_start") + width).cast("bigint").alias("size")).collect()
    before, starts = 0, []
    for part, size in sorted(sizes):
        starts.append((part, before))
        before += size
    starts = spark.createDataFrame(starts, "part int, before bigint")
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
