import hashlib
import pickle
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import ODD_TEXTS, documents, sentence
from tripyard.llm import exact_dedup, line_dedup, near_dedup
from tripyard.llm.bag_minhash import signatures
from tripyard.llm.components import connected_components
from tripyard.llm.encoding import BroadcastEncoder, Encoder
from tripyard.llm.storage import tokenizer_definition

LINE = "This line is repeated in many documents."


@pytest.mark.parametrize("bits", [line_dedup.FILTER_BITS, 64])
def test_repeated_lines_stay_once(spark, bits):
    texts = ODD_TEXTS + [f"{LINE}\nown {i}\n  {LINE.upper()}\t\nshort" for i in range(6)] + \
        ["only twice, this long line\nb", "a\nonly twice, this long line", LINE]
    rows = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(documents(spark, texts), filter_bits=bits).collect()}
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower()
    where = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(line.strip(" \t\n\v\f\r")) >= 20:
                where[key(line)].add(i)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        rest = [x for x in lines if len(where[key(x)]) < 3 or max(where[key(x)]) == i]
        assert (rows[i]["text"] or "") == "\n".join(rest)
        assert (rows[i]["n_lines"], rows[i]["n_dropped"]) == (len(lines), len(lines) - len(rest))
    assert rows[0]["text"] is None and rows[0]["extra"] == 1


def test_equal_texts(spark):
    texts = ODD_TEXTS + [sentence(9, 20_000)] * 3 + [sentence(9, 20_000) + "!"]
    rows = exact_dedup.equal_texts(documents(spark, texts)).collect()
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in rows} == expected and len(rows) == len(texts)


def test_one_row_stays_among_repeated_rows(spark):
    rows = exact_dedup.equal_texts(documents(spark, ["a", "a", "A", "b"], [5, 5, None, None])).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"]) for r in rows) == [(0, 0, 1), (0, 5, 3), (5, 5, 3), (5, 5, 3)]
    assert sum(r["kept"] for r in rows) == 2


def test_prints_of_chunks_combine():
    data = np.random.default_rng(0).integers(0, 256, 3 * exact_dedup.CHUNK_BYTES // 2, np.uint8)
    whole = exact_dedup.text_print(data.tobytes())
    for cut in (0, 1, 777, exact_dedup.CHUNK_BYTES // 2):
        left, right = data[:cut], data[cut:cut + exact_dedup.CHUNK_BYTES]
        rest = data[cut + exact_dedup.CHUNK_BYTES:]
        joined = exact_dedup.join_prints(exact_dedup.chunk_print(left), exact_dedup.chunk_print(right), len(right))
        joined = exact_dedup.join_prints(joined, exact_dedup.chunk_print(rest), len(rest))
        assert joined[0] << 31 | joined[1] == whole


def test_signature_agreement_is_the_weighted_similarity():
    draw = np.random.default_rng(1)
    elements = draw.integers(0, 1 << 63, 60).astype(np.uint64)
    for share in (0.2, 0.6, 0.9):
        a = draw.integers(0, 9, 60)
        b = np.where(draw.random(60) < share, a, draw.integers(0, 9, 60))
        owners = np.repeat([0, 1], [(a > 0).sum(), (b > 0).sum()])
        found = signatures(owners, np.concatenate([elements[a > 0], elements[b > 0]]),
                           np.concatenate([a[a > 0], b[b > 0]]).astype(float), 2, 20_000)
        similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        assert (found[0] == found[1]).mean() == pytest.approx(similarity, abs=0.02)


def test_texts_without_copies_stay_where_they_are_read(spark):
    described = spark.range(0, 400, 1, 4).select(
        F.expr("cast(string(if(id = 399, 1, id)) as binary)").alias("words"), F.monotonically_increasing_id().alias("node"),
        F.array("id").alias("bands"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, single = near_dedup._one_of_each(described)
        rows = single.select("bands", F.shiftright("node", 33).alias("read"), F.spark_partition_id().alias("place")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r["bands"][0] for r in rows) == list(range(399))
    assert len({(r["read"], r["place"]) for r in rows if r["bands"] != [1]}) == 4


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3), (139, 150)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(31)} | {i: 100 for i in [*range(100, 140), 150]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def changed(text: str, places: list[int]) -> str:
    words = text.split()
    for i in places:
        words[i] = "changed"
    return " ".join(words)


def test_very_many_dropped_documents_leave_the_same_rest(spark, monkeypatch):
    base = sentence(1, 100)
    texts = [changed(base, [i]) for i in range(30)] + [sentence(s, 60) for s in range(2, 30)] + [None]
    docs = documents(spark, texts, [*range(58), None]).withColumn("doc_id", F.col("doc_id").cast("int"))
    usual = sorted(map(str, near_dedup.drop_near_duplicates(docs).collect()))
    monkeypatch.setattr(near_dedup, "LOOKUP_MAX_ROWS", 5)
    assert sorted(map(str, near_dedup.drop_near_duplicates(docs).collect())) == usual and len(usual) == 30


def test_near_duplicates_equal_brute_force(spark):
    base = sentence(1, 200)
    texts = ODD_TEXTS + [base, base.upper(), base.replace(" ", "\n"), *[changed(base, [7 * i]) for i in range(25)],
                         *[changed(base, [5 * i, 90 + i, 150]) for i in range(10)], changed(base, list(range(0, 200, 9))),
                         *[sentence(s, 60) for s in range(2, 12)], "few words only", "few  words only"]
    rows = {r["doc_id"]: r for r in near_dedup.near_duplicate_groups(documents(spark, texts)).collect()}
    bags = []
    for text in texts:
        words = (text or "").lower().split()
        bags.append(Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else None)
    group = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if a and b and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [rows[i]["group_id"] for i in range(len(texts))] == group
    assert [i for i in rows if rows[i]["kept"]] and {i for i in rows if rows[i]["kept"]} == set(group)
    left = near_dedup.drop_near_duplicates(documents(spark, texts, [None, *range(1, len(texts))]))
    assert {r["doc_id"] or 0 for r in left.collect()} == set(group) and left.columns[0] == "text"
    assert near_dedup.near_duplicate_groups(documents(spark, [])).count() == 0


def test_one_task_holds_one_slice_of_the_line_filter(spark, monkeypatch):
    # Lines made up for this test: each stands in three documents, and their places lie in many slices.
    lines = [f"a line of more than twenty letters, number {i}" for i in range(40)]
    monkeypatch.setattr(line_dedup, "SLICE_BITS", 1 << 10)
    docs = documents(spark, ["\n".join(lines)] * 3).repartition(3)
    bits = line_dedup.repeated_filter(docs, 20, 1 << 16)
    digests = line_dedup.line_digests("\n".join(lines), 20)
    places = {int.from_bytes(d[i:i + 8], "little") % (1 << 16) for d in digests for i in (0, 8)}
    assert {i for i in range(1 << 16) if bits[i >> 3] >> (7 - (i & 7)) & 1} == places


def test_an_encoder_is_broadcast_without_what_it_remembers():
    definition = tokenizer_definition("word_bpe_49k.json")
    shared = BroadcastEncoder(definition)
    copy = pickle.loads(pickle.dumps(shared))
    assert copy.made is None and copy.encode("two words") == Encoder(definition, "u4").encode("two words")


def test_bands_of_one_text_alone_are_not_shuffled_with_shared_ones(spark, monkeypatch):
    texts = [sentence(i, 40) for i in range(60)]
    split, joined = near_dedup.split_by_keys, []

    def counted(rows, keys, columns):
        near, apart = split(rows, keys, columns)
        if columns == ["band"]:
            joined.append((near.count(), apart.count()))
        return near, apart

    monkeypatch.setattr(near_dedup, "split_by_keys", counted)
    groups = near_dedup.near_duplicate_groups(documents(spark, [*texts, texts[0] + " more"]))
    assert groups.where("group_size = 2").count() == 2
    (near, apart), = joined
    assert near + apart == 61 * near_dedup.BANDS and near <= 2 * near_dedup.BANDS
