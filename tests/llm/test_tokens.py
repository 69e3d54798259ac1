import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import ODD_TEXTS, documents, sentence
from tripyard.llm import packing, pieces, token_counts, token_files
from tripyard.llm.cutting_stock import plan_sequences
from tripyard.llm.elias_fano import EliasFano
from tripyard.llm.encoding import Encoder
from tripyard.llm.storage import tokenizer_definition, tokenizer_path

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def library_ids(name, text):
    return Tokenizer.from_str(tokenizer_definition(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encoder_equals_the_library(name):
    draw = random.Random(3)
    bits = ["a", "The", "é", " ", "  ", "\n", "\t", "'s", "22", ".", "!?", " ", "Σ", "ς", "²", "日本", "İ", "-", " \n",
            "<|endoftext|>", "<|startoftext|>", "<|endoftext"]
    texts = ODD_TEXTS[1:] + ["".join(draw.choice(bits) for _ in range(draw.randint(1, 30))) for _ in range(3000)]
    library = Tokenizer.from_str(tokenizer_definition(name))
    for specials_as_text in (False, True):
        library.encode_special_tokens = specials_as_text
        encoder = Encoder(tokenizer_definition(name), "u4", specials_as_text)
        for text, ids in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids.ids, text


def test_a_new_word_is_encoded_once_in_a_text(monkeypatch):
    encoder, encoded = Encoder(tokenizer_definition("byte_bpe_50k.json"), "u4"), []
    encode_part = encoder._part
    monkeypatch.setattr(encoder, "_part", lambda part: encoded.append(part) or encode_part(part))
    encoder.encode("the quixotic word and the quixotic thing")
    assert sorted(encoded) == ["and", "quixotic", "the", "thing", "word"]


@pytest.mark.parametrize("count, largest", [(0, 1), (1, 0), (1, 10 ** 9), (3000, 10), (3000, 10 ** 7)])
def test_elias_fano_round_trip_and_select(count, largest):
    values = np.sort(np.random.default_rng(5).integers(0, largest + 1, count))
    coded = EliasFano.encode(values)
    assert coded.values().tolist() == values.tolist()
    assert all(coded.select(i) == values[i] for i in range(0, count, 37))
    if count == 3000 and largest == 10 ** 7:
        assert len(coded.low) + len(coded.high) < 2 * count  # against eight bytes each


def test_token_files_hold_every_document(spark, scratch):
    ids = [7, 3, 3, None, *range(20, 20 + len(ODD_TEXTS) - 4)]
    definition = tokenizer_definition(TOKENIZERS[0])
    token_files.write_token_files(documents(spark, ODD_TEXTS, ids), f"{scratch}/files", definition)
    rows = sorted(token_files.read_documents(spark, f"{scratch}/files").collect(), key=lambda r: r["start"])
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows])[:-1].tolist()
    assert [r["doc_id"] for r in rows] == [None] + sorted(i for i in ids if i is not None)
    expected = sorted((i or -1, library_ids(TOKENIZERS[0], t) + [0]) for i, t in zip(ids, ODD_TEXTS))
    assert sorted((r["doc_id"] or -1, r["ids"]) for r in rows) == expected
    assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in rows)


def test_empty_tables(spark, scratch):
    none = documents(spark, [])
    definition = tokenizer_definition(TOKENIZERS[0])
    token_files.write_token_files(none, f"{scratch}/none", definition)
    assert token_files.read_documents(spark, f"{scratch}/none").count() == 0
    assert packing.pack_documents(none, definition).count() == 0


def test_packing_places_every_id_once(spark):
    texts = ODD_TEXTS + [sentence(i, 3 + i % 90) for i in range(300)]
    definition = tokenizer_definition(TOKENIZERS[1])
    rows = packing.pack_documents(documents(spark, texts), definition, capacity=256).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for i, text in enumerate(texts):
        ids = np.array(library_ids(TOKENIZERS[1], text) + [1], "<u4")
        at = 0
        for r in sorted(by_document[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:at].tobytes())
        assert at == len(ids)
    filled = 0
    for pieces_of in by_sequence.values():
        at = 0
        for r in sorted(pieces_of, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256
        filled += at
    assert filled > 0.97 * 256 * len(by_sequence)


@pytest.mark.parametrize("capacity", [7, 256, 2048])
def test_plan_holds_every_piece(capacity):
    counts = np.random.default_rng(1).integers(0, 40, capacity + 1)
    counts[0] = 0
    ranks, load = {}, {}
    for s in plan_sequences(counts):
        ranks.setdefault(s.length, []).extend(range(s.from_rank, s.to_rank))
        for rank in range(s.from_rank, s.to_rank):
            sequence = s.base + ((rank - s.from_rank) // s.bundle + s.shift) // s.each
            load[sequence] = load.get(sequence, 0) + s.length
    assert {k: sorted(v) for k, v in ranks.items()} == {n: list(range(c)) for n, c in enumerate(counts.tolist()) if c}
    assert max(load.values()) <= capacity


@pytest.mark.parametrize("block_bytes", [10, 64, 1 << 20])
def test_token_counts_do_not_depend_on_blocks(spark, scratch, block_bytes):
    ids = np.random.default_rng(2).integers(0, 6, 5001).astype("<u2")
    ids.tofile(f"{scratch}/with blank.bin")
    np.zeros(40, "<u2").tofile(f"{scratch}/open.bin")
    open(f"{scratch}/nothing.bin", "w").close()
    rows = token_counts.count_tokens(spark, scratch, 3, block_bytes=block_bytes).orderBy("file", "document").collect()
    ends = np.flatnonzero(ids == 3)
    stops = ends if ends[-1] == 5000 else np.append(ends, 5000)
    first = [r for r in rows if "with blank" in r["file"]]
    assert [r["n_tokens"] for r in first] == np.diff(stops, prepend=-1).tolist()
    assert [r["document"] for r in first] == list(range(len(stops)))
    assert sum(r["ended"] for r in first) == len(ends)
    assert [(r["start"], r["n_tokens"], r["ended"]) for r in rows if "open" in r["file"]] == [(0, 40, False)]


def test_byte_pair_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    draw = random.Random(4)
    bits = ["a", "the", " ", "  ", "\n", "     ", "ing", "é", "日本", "☃", "22", " of", "==", " \n"]
    texts = [t for t in ODD_TEXTS if not t or len(t) < 3000 and "½" not in t]
    texts += ["".join(draw.choice(bits) for _ in range(draw.randint(1, 25))) for _ in range(400)]
    model = pieces.PieceModel.load(tokenizer_path("piece_bpe_32k.model"))
    rows = pieces.decode_ids(pieces.encode_texts(documents(spark, texts), model), model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode(text), text
        assert r["text"] == text


def test_pieces_of_a_very_long_word_and_without_a_shuffle(spark):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_path("piece_bpe_32k.model")
    texts = ["".join(random.Random(5).choices("aeinrst", k=50_000)), None, ""]
    encoded = pieces.encode_texts(documents(spark, texts), pieces.PieceModel.load(path))
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    found = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert found == {0: SentencePieceProcessor(model_file=path).encode(texts[0]), 1: [], 2: []}


def test_unigram_pieces_take_the_best_path(spark):
    # A small unigram model made up for this test.
    table = [("▁", -4.0), ("a", -3.0), ("b", -3.0), ("ab", -4.5), ("▁a", -5.0), ("ba", -3.5), ("bab", -6.2), ("▁ab", -8.0)]
    model = pieces.PieceModel([(p, i + 1, s) for i, (p, s) in enumerate(table)], None, 0, "unigram")

    def best(word):
        if not word:
            return 0.0, []
        found = []
        for i, (piece, score) in enumerate(table):
            if word.startswith(piece):
                rest, ids = best(word[len(piece):])
                found.append((score + rest, [i + 1] + ids))
        return max(found)

    words = ["▁" + "".join(random.Random(i).choice("ab") for _ in range(i % 9 + 1)) for i in range(60)]
    rows = pieces.encode_words(spark.createDataFrame([(w,) for w in set(words)], "word string"), model).collect()
    value = {i + 1: s for i, (_, s) in enumerate(table)}
    assert len(rows) == len(set(words))
    for r in rows:
        assert sum(value[i] for i in r["ids"]) == pytest.approx(best(r["word"])[0])
        assert "".join(table[i - 1][0] for i in r["ids"]) == r["word"]


def test_piece_ids_do_not_depend_on_what_is_held_at_once(monkeypatch):
    texts = ODD_TEXTS + [sentence(i, 3 + i % 90) for i in range(40)]
    model = pieces.PieceModel.load(tokenizer_path("piece_bpe_32k.model"))
    lattice, words = pieces.Lattice(model), [pieces.WORDS.findall(pieces.SPACE + (t or "")) for t in texts]
    whole = lattice.encode(words)
    monkeypatch.setattr(pieces, "FOLDED", 7)
    fold, held = pieces.Lattice._fold, []
    monkeypatch.setattr(pieces.Lattice, "_fold", lambda self, some: held.append(len(some)) or fold(self, some))
    assert pieces.Lattice(model).encode(words) == whole
    assert max(held) == 7 and len(held) > 1
