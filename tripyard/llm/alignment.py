"""Align the tokens of two tokenizers over the same texts, by byte offsets.

Every text is tokenised as a whole by both. Where a token that starts with a
space begins at the same byte in both, the text is cut into windows. How the
tokens of a window line up depends on their ids alone, so each different window
is aligned once per worker and remembered.

Two tokens can only end together if the bytes of one end with those of the
other. The vocabularies therefore bound the pairs of ids that can ever be
linked, a few hundred thousand, whatever the size of the corpus: pairs are
counted in an array with one place for each.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.encoding import SPELLING, encoder

#: Windows that a worker remembers, those seen first, some 300 bytes each. Others are aligned each time.
REMEMBERED_WINDOWS = 200_000
#: Words whose pieces a worker remembers, those seen first, some 150 bytes each.
REMEMBERED_WORDS = 200_000
#: Longer windows, in tokens of both sides, are aligned each time.
LONGEST_REMEMBERED = 40

ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary")


@dataclass(frozen=True, eq=False)
class TokenPairs:
    """The bytes of each token of both vocabularies, and all pairs of ids whose tokens can end together."""

    definition: str
    pieces: bytes
    bytes_a: list[bytes]
    bytes_b: list[bytes]
    keys: np.ndarray  # id_a * len(bytes_b) + id_b, ascending

    @classmethod
    def load(cls, definition: str, pieces: bytes) -> TokenPairs:
        """From the text of a byte-level tokenizer's JSON file and the content of a SentencePiece model file."""
        bytes_a, bytes_b = byte_level_tokens(definition), piece_tokens(pieces)
        keys = set()
        for longer, shorter, key in ((bytes_a, bytes_b, lambda i, j: i * len(bytes_b) + j),
                                     (bytes_b, bytes_a, lambda i, j: j * len(bytes_b) + i)):
            ids: dict[bytes, list[int]] = {}
            for j, token in enumerate(shorter):
                ids.setdefault(token, []).append(j)
            for i, token in enumerate(longer):
                for start in range(len(token)):
                    keys.update(key(i, j) for j in ids.get(token[start:], ()))
        return cls(definition, pieces, bytes_a, bytes_b, np.array(sorted(keys), np.int64))


def byte_level_tokens(definition: str) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer; special tokens have none."""
    whole = json.loads(definition)
    byte_of = {letter: byte for byte, letter in SPELLING.items()}
    special = {token["id"] for token in whole.get("added_tokens", []) if token.get("special")}
    vocabulary = whole["model"]["vocab"]
    tokens = [b""] * (max([*vocabulary.values(), *special]) + 1)
    for token, i in vocabulary.items():
        if i not in special:
            tokens[i] = bytes(byte_of[letter] for letter in token)
    return tokens


def piece_tokens(pieces: bytes) -> list[bytes]:
    """The bytes of each id of a SentencePiece model, space marks as spaces; control tokens have none."""
    model = piece_processor(pieces)
    tokens = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            tokens.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            tokens.append(b"")
        else:
            tokens.append(piece.replace("▁", " ").encode())
    return tokens


def piece_processor(pieces: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=pieces)


class PieceEncoder:
    """Texts to little-endian id bytes of a SentencePiece model, None where its tokens do not give the text back.

    No piece of a model trained on words goes past a space that follows another
    character, so the ids of a text are those of its words in order. Texts with
    runs of spaces, and all texts of other models, are encoded whole.
    """

    def __init__(self, pieces: bytes, tokens: list[bytes]):
        self.encode_pieces = piece_processor(pieces).encode
        self.tokens = tokens
        self.spaced = np.array([token[:1] == b" " for token in tokens])
        self.by_word = not any(b" " in token.lstrip(b" ") for token in tokens) and self.matches(self.encode_pieces("a"), "a")
        self.words: dict[str, bytes] = {}

    def matches(self, ids: list[int], text: str) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == f" {text}".encode("utf-8", "surrogatepass")

    def encode(self, text: str) -> bytes | None:
        if self.by_word and "  " not in text and text[0] != " " and text[-1] != " ":
            words = text.split(" ")
            found = list(map(self.words.get, words))
            missing = [i for i, ids in enumerate(found) if ids is None]
            if not missing or self.encode_words(words, missing, found):
                return b"".join(found)
        ids = self.encode_pieces(text)
        return struct.pack(f"<{len(ids)}I", *ids) if self.matches(ids, text) else None

    def encode_words(self, words: list[str], missing: list[int], found: list[bytes | None]) -> bool:
        """Fill in the ids of the missing words, encoded together; False if tokens do not give them back."""
        together = " ".join([words[i] for i in missing])
        ids = self.encode_pieces(together)
        if not self.matches(ids, together):
            return False
        ids = np.array(ids, "<u4")
        cuts = (np.append(np.flatnonzero(self.spaced[ids]), len(ids)) * 4).tolist()  # each word begins with its space
        packed = ids.tobytes()
        for i, start, end in zip(missing, cuts, cuts[1:]):
            found[i] = packed[start:end]
            if len(self.words) < REMEMBERED_WORDS and end - start <= 4 * LONGEST_REMEMBERED:
                self.words[words[i]] = found[i]
        return True


class Aligner:
    """Aligns texts in one worker."""

    def __init__(self, pairs: TokenPairs):
        self.pairs = pairs
        self.encode_a = encoder(pairs.definition, specials_as_text=True).encode
        self.keeps_bytes = not json.loads(pairs.definition).get("normalizer")
        self.encode_b = PieceEncoder(pairs.pieces, pairs.bytes_b).encode
        self.sides = [(np.array([len(t) for t in tokens]), np.array([t[:1] == b" " for t in tokens]))
                      for tokens in (pairs.bytes_a, pairs.bytes_b)]
        # Each id as text, followed by a comma within a group, by a bar at the end of its first side, and by a semicolon at its end.
        self.width = max(len(pairs.bytes_a), len(pairs.bytes_b))
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(self.width)]
        self.windows: dict[tuple[bytes, bytes], tuple[str, bytes]] = {}

    def align(self, text: str | None) -> tuple[int, int, int, str, bytes]:
        """(tokens of a, tokens of b, groups, the groups as text, places of the linked pairs); all empty if a side lost bytes."""
        if not text:
            return 0, 0, 0, "", b""
        a, b = self.encode_a(f" {text}"), self.encode_b(text)
        if b is None:
            return 0, 0, 0, "", b""
        ids_a, ids_b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
        if not self.keeps_bytes and b"".join(map(self.pairs.bytes_a.__getitem__, ids_a.tolist())) != f" {text}".encode():
            return 0, 0, 0, "", b""
        ends, marked = [], []
        for ids, (lengths, spaced) in zip((ids_a, ids_b), self.sides):
            sizes = lengths[ids]
            ends.append(np.cumsum(sizes))
            marked.append((ends[-1] - sizes)[spaced[ids]])
        anchors = np.intersect1d(*marked, assume_unique=True)  # the first token of both starts with the space put before
        # A token that starts at an anchor follows all tokens that end there or before.
        cuts = [np.append(np.searchsorted(own, anchors, side="right"), len(own)) for own in ends]
        cuts_a, cuts_b = [(own * 4).tolist() for own in cuts]
        windows = list(zip([a[i:j] for i, j in zip(cuts_a, cuts_a[1:])], [b[i:j] for i, j in zip(cuts_b, cuts_b[1:])]))
        found = list(map(self.windows.get, windows))
        new = [i for i, known in enumerate(found) if known is None]
        if new:
            for i, aligned in zip(new, self.align_windows(new, (ids_a, ids_b), ends, cuts)):
                found[i] = aligned
                if len(self.windows) < REMEMBERED_WINDOWS and len(windows[i][0]) + len(windows[i][1]) <= 4 * LONGEST_REMEMBERED:
                    self.windows[windows[i]] = aligned
        groups, links = zip(*found)
        links = b"".join(links)
        return len(a) // 4, len(b) // 4, len(links) // 4, "".join(groups)[:-1], links

    def align_windows(self, new: list[int], ids: tuple, ends: list, cuts: list) -> list[tuple[str, bytes]]:
        """For each window numbered in `new`, its groups between shared ends, and the places of the pairs that end them."""
        chosen = np.zeros(len(cuts[0]) - 1, bool)
        chosen[new] = True
        sizes = [np.diff(own) for own in cuts]
        within = [np.repeat(chosen, own) for own in sizes]
        (ids_a, ids_b), (ends_a, ends_b) = [[each[own] for each, own in zip(side, within)] for side in (ids, ends)]
        size_a, size_b = [own[chosen] for own in sizes]
        nearest = np.searchsorted(ends_b, ends_a)  # the last token of a window ends in both, so there always is one
        last_a = np.flatnonzero(ends_b[nearest] == ends_a)
        last_b = nearest[last_a]
        closes_a, closes_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        closes_a[last_a], closes_b[last_b] = 1, 1
        # Group by group, the tokens of the first side go before those of the second.
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + np.append(0, last_b + 1)[group_a]] = ids_a + self.width * closes_a
        order[np.arange(len(ids_b)) + (last_a + 1)[group_b]] = ids_b + 2 * self.width * closes_b
        names = list(map(self.names.__getitem__, order.tolist()))
        keys = ids_a[last_a].astype(np.int64) * len(self.pairs.bytes_b) + ids_b[last_b]
        links = np.searchsorted(self.pairs.keys, keys).astype("<i4").tobytes()
        until = np.cumsum(size_a + size_b).tolist()
        linked = (np.cumsum(closes_a)[np.cumsum(size_a) - 1] * 4).tolist()
        return [("".join(names[i:j]), links[k:m]) for i, j, k, m in zip([0, *until], until, [0, *linked], linked)]


@lru_cache(maxsize=1)
def aligner(pairs: TokenPairs) -> Aligner:
    """The worker's aligner, which keeps what it remembers from one task to the next."""
    return Aligner(pairs)


def align_texts(docs: DataFrame, pairs: TokenPairs) -> DataFrame:
    """One row per row of docs: doc_id, n_a, n_b, n_groups, groups, links.

    docs has doc_id and text; other columns are ignored. Both tokenizers see
    the text with a space before it, and strings of special tokens as ordinary
    text. groups lists the ids between shared ends, as a1,a2|b1;a3|b2,b3.
    links holds a four-byte place in `pairs.keys` for each pair of tokens that
    end together. A null or empty text has no tokens, nor has one that either
    tokenizer does not give back byte for byte. Repeated rows are aligned as
    often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(shared.value).align
        for whole in batches:
            for start in range(0, whole.num_rows, 200):  # the groups are several times as long as their texts
                batch = whole.slice(start, 200)
                found = list(zip(*[align(text.as_py()) for text in batch.column("text")]))
                columns = [pa.array(values, kind) for values, kind in zip(
                    found, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(aligned, ALIGNED)


def count_links(aligned: DataFrame, pairs: TokenPairs) -> np.ndarray:
    """How often each pair of `pairs.keys` is linked in all texts; the vocabularies bound its size."""
    size = len(pairs.keys)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            links = b"".join(batch.column("links").to_pylist())
            counts += np.bincount(np.frombuffer(links, "<i4"), minlength=size)
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"place": pa.array(places, pa.int64()), "n": pa.array(counts[places], pa.int64())})

    totals = aligned.select("links").mapInArrow(counted, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    counts = np.zeros(size, np.int64)
    for place, n in totals.collect():
        counts[place] = n
    return counts


def rate_links(aligned: DataFrame, pairs: TokenPairs) -> DataFrame:
    """aligned with n_links, n_best and count_sum in place of links.

    A link's count is how often its pair of ids is linked in all texts of
    `aligned`. n_best counts the links whose pair is the most frequent of all
    pairs of its second id, ties included; count_sum adds up the counts.
    """
    counts = count_links(aligned, pairs)
    second = pairs.keys % len(pairs.bytes_b)
    highest = np.zeros(len(pairs.bytes_b), np.int64)
    np.maximum.at(highest, second, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[second]))

    @F.pandas_udf("n_links bigint, n_best bigint, count_sum bigint")
    def rated(links: pd.Series) -> pd.DataFrame:
        counts, best = shared.value
        rows = [np.frombuffer(each, "<i4") for each in links]
        return pd.DataFrame({"n_links": [len(r) for r in rows], "n_best": [int(best[r].sum()) for r in rows],
                             "count_sum": [int(counts[r].sum()) for r in rows]})

    kept = [c for c in aligned.columns if c != "links"]
    return aligned.withColumn("__rated", rated("links")).select(*kept, "__rated.*")
