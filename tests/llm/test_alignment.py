import random
from collections import Counter

import pytest

from tests.llm.texts import ODD_TEXTS, documents, sentence
from tripyard.llm import alignment
from tripyard.llm.storage import stored, tokenizer_definition, tokenizer_path


@pytest.fixture(scope="module")
def pairs():
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        return alignment.TokenPairs.load(tokenizer_definition("byte_bpe_50k.json"), file.read())


def plain_alignment(text, pairs, first, second):
    """Groups and links of one text by the libraries' own tokens and sets of byte offsets."""
    a = first.encode(" " + text, add_special_tokens=False).ids if text else []
    b = second.encode(text or "")
    whole = (" " + text).encode() if text else b""
    if b"".join(pairs.bytes_a[i] for i in a) != whole or b"".join(pairs.bytes_b[i] for i in b) != whole:
        return [], [], [], []
    ends = []
    for ids, tokens in ((a, pairs.bytes_a), (b, pairs.bytes_b)):
        at, own = 0, []
        for i in ids:
            at += len(tokens[i])
            own.append(at)
        ends.append(own)
    shared = sorted(set(ends[0]) & set(ends[1]))
    groups = [tuple([i for i, end in zip(ids, own) if low < end <= high] for ids, own in zip((a, b), ends))
              for low, high in zip([0, *shared], shared)]
    links = [(x, y) for x, end in zip(a, ends[0]) for y in [i for i, other in zip(b, ends[1]) if other == end]]
    return a, b, groups, links


def test_alignment_equals_sets_of_offsets(spark, pairs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    draw = random.Random(8)
    bits = ["a", "The", " ", "  ", "\n", "'s", "ing", "é", "日本", "☃", "2024", " of", "<s>", "<0x41>", "<|endoftext|>", "▁"]
    texts = [t for t in ODD_TEXTS if not t or len(t) < 10_000] + [sentence(i, 40) for i in range(30)]
    texts += ["".join(draw.choice(bits) for _ in range(draw.randint(1, 30))) for _ in range(300)]
    aligned = stored(alignment.align_texts(documents(spark, texts), pairs), "aligned-test")
    first, second = Tokenizer.from_str(pairs.definition), SentencePieceProcessor(model_proto=pairs.pieces)
    first.encode_special_tokens = True
    expected = [plain_alignment(text, pairs, first, second) for text in texts]
    counts = Counter(link for *_, links in expected for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    rows = alignment.rate_links(aligned, pairs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        a, b, groups, links = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(links)), texts[r.doc_id]
        assert r.groups == ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        assert r.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert r.count_sum == sum(counts[link] for link in links)
    assert any(not expected[i][0] for i, text in enumerate(texts) if text and "▁" in text)


def test_full_memory_changes_nothing(pairs, monkeypatch):
    texts = [sentence(i, 30) for i in range(20)]
    usual = [alignment.Aligner(pairs).align(text) for text in texts]
    monkeypatch.setattr(alignment, "REMEMBERED_WINDOWS", 3)
    small = alignment.Aligner(pairs)
    assert [small.align(text) for text in texts] == usual and len(small.windows) == 3


def test_empty_table_and_repeated_rows(spark, pairs):
    none = alignment.align_texts(documents(spark, []), pairs)
    assert alignment.rate_links(none, pairs).count() == 0
    twice = alignment.rate_links(alignment.align_texts(documents(spark, ["so it goes"] * 2, [5, None]), pairs), pairs).collect()
    assert [r.count_sum for r in twice] == [2 * r.n_links for r in twice] and len(twice) == 2
