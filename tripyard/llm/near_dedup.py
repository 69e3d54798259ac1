"""Group documents whose word sequences overlap for the most part.

A document is the multiset of its runs of five words. Documents of equal words
count once. Signatures of the multisets are cut into bands; documents that
share a band are compared exactly, first with the document of the band that
shares most bands with others. Those that this does not connect are then
compared, block by block, with everything their bands connect them to. No link
between documents that share a band is lost, a group of many copies costs about
one comparison per copy, and no table of all pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.bag_minhash import mixed, signatures
from tripyard.llm.components import connected_components
from tripyard.llm.storage import stored
from tripyard.operators.joins import LOOKUP_MAX_ROWS, split_by_keys

#: At a similarity of 0.8, all 40 bands of 7 places differ for one pair in 12,000.
BANDS, BAND_PLACES = 40, 7
#: Texts of a block, and texts not yet connected that one task compares with it.
BLOCK_TEXTS, LOOSE_TEXTS = 1000, 500
#: Texts whose signatures are made together.
TOGETHER = 256

_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers 0 to n of the hash base modulo 2^64, and of its inverse."""
    if len(_POWERS[0]) <= n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for i, base in enumerate((_BASE, inverse)):
            _POWERS[i] = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(2 * n, base)]))
    return _POWERS


def shingles(words: bytes, run: int) -> np.ndarray:
    """A hash of each run of words; words are separated by one blank. A shorter text is one run."""
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(words, np.uint8)
    up, down = _powers(len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])])
    blanks = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], blanks + 1])
    ends = np.concatenate([blanks, [len(data)]])
    runs = max(1, len(starts) - run + 1)
    starts, ends = starts[:runs], ends[-runs:]
    return mixed((sums[ends] - sums[starts]) * down[starts])


def normalised(text: str | None) -> bytes:
    return " ".join((text or "").lower().split()).encode("utf-8", "surrogatepass")


def _describe(docs: DataFrame, run: int) -> DataFrame:
    """doc_id, words (digest), bag (sorted hashes of run and occurrence) and bands of each text."""
    places = BANDS * BAND_PLACES

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(start, TOGETHER)
                texts = [normalised(t.as_py()) for t in batch.column("text")]
                owners, elements, weights, bags = [], [], [], []
                for i, text in enumerate(texts):
                    element, weight = np.unique(shingles(text, run), return_counts=True)
                    owners.append(np.full(len(element), i))
                    elements.append(element)
                    weights.append(weight)
                    which = np.repeat(np.arange(len(element)), weight)
                    occurrence = np.arange(len(which)) - np.repeat(np.cumsum(weight) - weight, weight)
                    units = mixed(element[which] + occurrence.astype(np.uint64)) >> np.uint64(32)
                    bags.append(np.unique(units.astype("<u4")).tobytes())
                found = signatures(np.concatenate(owners), np.concatenate(elements),
                                   np.concatenate(weights).astype(float), len(texts), places)
                bands = found.view(np.uint64).reshape(len(texts), BANDS, BAND_PLACES)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(texts), BANDS))
                for i in range(BAND_PLACES):
                    keys = mixed(keys ^ bands[:, :, i])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id"),
                    "words": pa.array([xxhash.xxh3_128_digest(t) if t else None for t in texts], pa.binary()),
                    "bag": pa.array(bags, pa.binary()),
                    "bands": pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))})

    return docs.mapInArrow(rows, "doc_id bigint, words binary, bag binary, bands array<bigint>")


def _one_of_each(described: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(words and smallest node of equal texts, the rows of those nodes); only texts that may have copies are shuffled whole."""
    equal = stored(described.groupBy("words").agg(F.min("node").alias("node"), F.count("*").alias("times")), "equal-words")
    copied, alone = split_by_keys(described, equal.where("times > 1"), ["words"])
    return equal.drop("times"), alone.unionByName(copied.join(equal.select("node"), "node", "left_semi"))


def _similar(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose multisets overlap in at least `least` of their union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("bag_a"), batch.column("bag_b")):
                a, b = np.frombuffer(a.as_py(), "<u4"), np.frombuffer(b.as_py(), "<u4")
                if min(len(a), len(b)) < least * max(len(a), len(b)):
                    keep.append(False)
                    continue
                both = np.concatenate([a, b])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common >= least * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(
                pa.array(keep, pa.bool_()))

    # Most texts are like no other: their bags are not shuffled.
    side = lambda name: split_by_keys(bags, pairs.select(F.col(name).alias("node")), ["node"])[0].select(
        F.col("node").alias(name), F.col("bag").alias(f"bag_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "bag_a", "bag_b").mapInArrow(
        compare, "a bigint, b bigint")


def _block_links(loose: pd.DataFrame, block: pd.DataFrame, least: float) -> pd.DataFrame:
    """For each loose text, one link to each component that has a text like it in the block."""
    a, b = [], []
    if len(loose) and len(block):
        bags = [np.frombuffer(bag, "<u4") for bag in block["bag"]]
        sizes = np.array([len(bag) for bag in bags])
        units = np.concatenate(bags)
        order = np.argsort(units, kind="stable")
        units, owners = units[order], np.repeat(np.arange(len(bags)), sizes)[order]
        nodes, roots = block["node"].to_numpy(), block["root"].to_numpy()
        for node, root, bag in zip(loose["node"], loose["root"], loose["bag"]):
            own = np.frombuffer(bag, "<u4")
            low, high = np.searchsorted(units, own), np.searchsorted(units, own, side="right")
            times = high - low
            places = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            common = np.bincount(owners[places], minlength=len(bags))
            alike = np.flatnonzero((common >= least * (len(own) + sizes - common)) & (roots != root))
            first = alike[np.unique(roots[alike], return_index=True)[1]]
            a += [node] * len(first)
            b += nodes[first].tolist()
    return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})


def _links_of_the_rest(members: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """Links between different components among texts that bands connect; members has node, root and group."""
    counts = members.groupBy("group", "root").count()
    # The largest component of a group is never compared with itself.
    groups = stored(counts.groupBy("group").agg(
        F.max_by("root", F.struct("count", "root")).alias("usual"), F.max("count").alias("most"), F.sum("count").alias("all"))
        .where("most < all").select(
            "group", "usual", F.ceil((F.col("all") - F.col("most")) / LOOSE_TEXTS).alias("parts"),
            F.ceil(F.col("all") / BLOCK_TEXTS).alias("blocks")), "open-groups")
    members = stored(members.join(groups, "group"), "open-nodes")
    texts = stored(members.join(split_by_keys(bags, members, ["node"])[0], "node"), "open-texts")
    spread = F.xxhash64("node")
    block = texts.select("group", F.pmod(spread, "blocks").alias("block"),
                         F.explode(F.expr("sequence(0L, parts - 1L)")).alias("part"), "node", "root", "bag")
    loose = texts.where("root != usual").select(
        "group", F.explode(F.expr("sequence(0L, blocks - 1L)")).alias("block"), F.pmod(spread, "parts").alias("part"),
        "node", "root", "bag")
    key = ["group", "block", "part"]
    return loose.groupBy(*key).cogroup(block.groupBy(*key)).applyInPandas(
        lambda some, rest: _block_links(some, rest, least), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, least: float = 0.8, run: int = 5) -> DataFrame:
    """One row per row of docs: doc_id, group_id (smallest doc_id of its group), group_size, kept.

    docs has doc_id and text; other columns are ignored. Texts are compared in
    lower case and without regard to white space. Two texts are linked if the
    runs of `run` words that they share, counted as often as they occur, are at
    least `least` of all; a shorter text is one run. Linked texts form one
    group, of which the row with the smallest doc_id is kept (a null doc_id
    last). A text without words is always a group of its own.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    described = stored(_describe(docs, run).withColumn("node", F.monotonically_increasing_id()), "described")
    worded = described.where("words is not null")
    equal, single = _one_of_each(worded.select("words", "node", "bands"))
    banded = single.select("node", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").count().where("count > 1"), "shared-bands")
    # Most bands belong to one text: they are told apart where they are read.
    members = stored(split_by_keys(banded, shared, ["band"])[0].join(shared, "band"), "band-members")
    known = members.groupBy("node").agg(F.sum("count").alias("known"))
    centres = members.join(known, "node").groupBy("band").agg(
        F.max_by("node", F.struct("known", "node")).alias("centre"))
    members = stored(members.select("band", "node").join(stored(centres, "centres"), "band"), "centred-members")

    bags = described.select("node", "bag")
    compared = stored(members.where("node != centre").select(
        F.col("centre").alias("a"), F.col("node").alias("b")).distinct(), "compared-pairs")
    links = stored(_similar(compared, bags, least), "first-links")
    roots = connected_components(links)

    # Bands that still hold several components connect their texts loosely.
    placed = stored(members.join(roots, "node", "left").select(
        "band", "centre", "node", F.coalesce("root", "node").alias("root")), "placed-members")
    several = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    left = stored(placed.join(several.select("band"), "band", "left_semi"), "open-members")
    groups = connected_components(left.select(F.col("centre").alias("a"), F.col("node").alias("b")))
    rest = left.select("node", "root").distinct().join(groups.withColumnRenamed("root", "group"), "node")
    roots = connected_components(links.unionByName(_links_of_the_rest(rest, bags, least)))

    nodes = described.select("doc_id", "words", "node").join(
        equal.select("words", F.col("node").alias("same")), "words", "left")
    grouped = nodes.join(roots.select(F.col("node").alias("same"), "root"), "same", "left").select(
        "doc_id", "node", F.coalesce("root", "same", "node").alias("group"))
    grouped = stored(grouped, "grouped")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    groups = stored(grouped.groupBy("group").agg(F.min(order).alias("first"), F.count("*").alias("group_size")), "groups")
    return grouped.join(groups, "group").select(
        "doc_id", F.col("first.doc_id").alias("group_id"), "group_size",
        (F.col("node") == F.col("first.node")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, least: float = 0.8, run: int = 5) -> DataFrame:
    """docs with one row of each group left, all columns as they are.

    Rows that share a doc_id stay or go together, and stay if one of them is
    kept; rows without a doc_id stay.
    """
    own_type = docs.schema["doc_id"].dataType
    groups = near_duplicate_groups(docs, least, run)
    gone = stored(groups.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept")
                  .select(F.col("doc_id").cast(own_type).alias("doc_id")), "dropped-documents")
    if gone.limit(LOOKUP_MAX_ROWS + 1).count() <= LOOKUP_MAX_ROWS:
        return docs.join(F.broadcast(gone), "doc_id", "left_anti").select(*docs.columns)
    # Texts that surely stay are not shuffled, however many documents go.
    suspects, others = split_by_keys(docs, gone, ["doc_id"])
    return others.unionByName(suspects.join(gone, "doc_id", "left_anti").select(*docs.columns))
