"""SentencePiece encoding and decoding by the table of pieces.

Each word is cut into every substring a piece could be, the substrings are
joined to the pieces, and the matches of a word form a lattice. A fold over the
lattice chooses the pieces: the best path for unigram models, and for byte-pair
models the merges in order of rank, which the best path does not reproduce.

The table of pieces has a fixed size, so every task holds it and joins the
words of its own texts: neither words nor ids are shuffled. A task remembers
the ids of words, and cuts a frequent word once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
#: A word starts at a space mark after another character; line breaks stand alone.
WORDS = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
#: Characters of the words whose ids a task remembers, some 40 bytes each; when there are more, it starts anew.
REMEMBERED = 5_000_000
#: Texts whose words are cut, or whose ids are spelled, together.
TOGETHER = 1000
#: Words whose lattices a task holds at once.
FOLDED = 16_000


@dataclass(frozen=True)
class PieceModel:
    """The pieces of a model: (piece, id, score), the id of byte 0 if unknown characters become bytes, and the kind.

    No piece may hold a space mark after another character, and none but single
    marks may hold a line break; both hold for models trained on words.
    """

    pieces: list[tuple[str, int, float]]
    first_byte: int | None
    unknown: int
    kind: str  # "bpe" or "unigram"

    @classmethod
    def load(cls, path: str, kind: str = "bpe") -> PieceModel:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        first = model.piece_to_id("<0x00>")
        return cls([(model.id_to_piece(i), i, model.get_score(i)) for i in usual],
                   first if model.is_byte(first) else None, model.unk_id(), kind)


class Lattice:
    """The pieces found in words and the fold that chooses among them, for many words at once."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.lowest = min(score for _, _, score in model.pieces) - 10
        # Each beginning of a piece has a number; a step leads from one, by a character, to the next longer one.
        numbers, steps = {"": 0}, {}
        for piece, _, _ in model.pieces:
            for size in range(1, len(piece) + 1):
                if piece[:size] not in numbers:
                    steps[numbers[piece[:size - 1]] << 21 | ord(piece[size - 1])] = numbers[piece[:size]] = len(numbers)
        self.steps = np.array(sorted(steps), np.int64)
        self.reached = np.array([steps[key] for key in self.steps.tolist()])
        self.ids, self.scores = np.full(len(numbers), -1), np.zeros(len(numbers))
        for piece, i, score in model.pieces:
            self.ids[numbers[piece]], self.scores[numbers[piece]] = i, score
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _edges(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """(start, till, id, score) of each piece in the words, and of each single character; unknown ones have id -1."""
        start, size, found = np.flatnonzero(np.arange(len(codes)) < ends), 0, []
        number = np.zeros(len(start), np.int64)
        while len(start):
            key = number << 21 | codes[start + size]
            place = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            hit = self.steps[place] == key
            size += 1
            if size == 1:
                new = start[~hit]
                found.append((new, new + 1, np.full(len(new), -1), np.full(len(new), self.lowest)))
            start, number = start[hit], self.reached[place[hit]]
            ids, whole = self.ids[number], self.ids[number] >= 0
            if size == 1:
                found.append((start, start + 1, ids, np.where(whole, self.scores[number], self.lowest)))
            else:
                found.append((start[whole], start[whole] + size, ids[whole], self.scores[number[whole]]))
            more = start + size < ends[start]
            start, number = start[more], number[more]
        return tuple(map(np.concatenate, zip(*found)))

    def _fold(self, words: list[str]) -> list[bytes]:
        """Little-endian ids of each word. Each turn takes the next edge of every word that has one left."""
        sizes = np.array([len(word) for word in words])
        ends = np.cumsum(sizes + 1) - 1  # one place more than characters: each word has borders of its own
        firsts = ends - sizes
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(words)), sizes + 1)
        start, till, ids, score = self._edges(codes, ends[owner])
        chosen, after = np.full(len(codes), -1), np.zeros(len(codes), np.int64)
        unigram = self.model.kind == "unigram"
        if unigram:
            order = np.lexsort((start, till, owner[start]))
            best, before, into = np.full(len(codes), -np.inf), np.zeros(len(codes), np.int64), np.full(len(codes), -1)
            best[firsts] = 0
        else:
            single = till - start == 1
            chosen[start[single]], after[start[single]] = ids[single], till[single]
            start, till, ids, score = (column[~single] for column in (start, till, ids, score))
            order = np.lexsort((start, till - start, -score, owner[start]))
        whose = owner[start[order]]
        turn = np.arange(len(order)) - np.searchsorted(whose, whose)
        order = order[np.argsort(turn, kind="stable")]
        for edges in np.split(order, np.cumsum(np.bincount(turn))[:-1]) if len(order) else []:
            a, b = start[edges], till[edges]
            if unigram:
                better = best[a] + score[edges] > best[b]
                a, b, edges = a[better], b[better], edges[better]
                best[b], before[b], into[b] = best[a] + score[edges], a, ids[edges]
            else:  # a piece forms where exactly two parts meet
                middle = after[a]
                meets = (middle > 0) & (middle < b) & (after[middle] == b)
                a, b, middle = a[meets], b[meets], middle[meets]
                after[a], after[middle], chosen[a] = b, 0, ids[edges[meets]]
        if unigram:
            left = ends[sizes > 0]
            while len(left):
                after[before[left]], chosen[before[left]] = left, into[left]
                left = before[left]
                left = left[left > firsts[owner[left]]]
        parts = np.flatnonzero(after)
        spelled = {} if self.model.first_byte is None else {
            i: [self.model.first_byte + b for b in chr(codes[parts[i]]).encode("utf-8", "surrogatepass")]
            for i in np.flatnonzero(chosen[parts] < 0).tolist()}
        lengths = np.ones(len(parts), np.int64)
        lengths[list(spelled)] = [len(b) for b in spelled.values()]
        places = np.concatenate([[0], np.cumsum(lengths)])
        flat = np.repeat(np.where(chosen[parts] < 0, self.model.unknown, chosen[parts]), lengths).astype("<i4")
        for i, values in spelled.items():
            flat[places[i]:places[i + 1]] = values
        cuts = (places[np.searchsorted(parts, np.append(firsts, len(codes)))] * 4).tolist()
        whole = flat.tobytes()
        return [whole[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """Little-endian ids of texts that are cut into words."""
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        new = list(set().union(*texts).difference(self.known))
        for start in range(0, len(new), FOLDED):
            some = new[start:start + FOLDED]
            self.known.update(zip(some, self._fold(some)))
            self.held += sum(map(len, some))
        return [b"".join(map(self.known.__getitem__, words)) for words in texts]


def _encoded(table: DataFrame, column: str, model: PieceModel, words_of: Callable[[str | None], list[str]]) -> DataFrame:
    """The first column of table, and the ids of all words of `column`. Nothing is shuffled: the table of pieces is small."""
    first = table.schema.fields[0]
    shared = table.sparkSession.sparkContext.broadcast(Lattice(model))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(start, TOGETHER)
                ids = shared.value.encode([words_of(text.as_py()) for text in batch.column(column)])
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(ids), "<i4"))],
                    [first.name, "ids"])

    return table.mapInArrow(rows, T.StructType([first, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """(word, ids) for a table of words in which blanks are space marks."""
    return _encoded(words.select("word"), "word", model, lambda word: [word] if word else [])


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id and ids of every whole text, one row per row of docs.

    docs has doc_id and text; other columns are ignored. A null or empty text
    has no ids. Repeated rows are encoded as often as they occur. Texts are
    taken as they are: a model's own character rules are not applied, but a
    space mark is put before the text.
    """
    return _encoded(docs.select("doc_id", "text"), "text", model,
                    lambda text: WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else [])


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """encoded with text, the text that its ids spell; null ids give null. A column named text is replaced."""
    spelled = {i: piece.replace(SPACE, " ").encode() for piece, i, _ in model.pieces}
    if model.first_byte is not None:
        spelled |= {model.first_byte + b: bytes([b]) for b in range(256)}
    unknown = max(spelled) + 1
    shared = encoded.sparkSession.sparkContext.broadcast([spelled.get(i, b" \xe2\x81\x87 ") for i in range(unknown + 1)])

    def spell(column: pa.Array) -> pa.Array:
        ids = column.flatten().fill_null(unknown).to_numpy(zero_copy_only=False)
        parts = pa.array(shared.value, pa.binary()).take(pa.array(np.where((ids < 0) | (ids > unknown), unknown, ids)))
        ends = np.cumsum(np.append(0, pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)))
        whole = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts), b"")
        return pa.array([spelt.decode("utf-8", "replace")[1:] if valid else None
                         for spelt, valid in zip(whole.to_pylist(), column.is_valid().to_pylist())], pa.string())

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        # A batch may hold ten thousand long texts; their pieces take many times the room of the ids.
        return pa.concat_arrays([spell(column.slice(start, TOGETHER)) for start in range(0, max(len(column), 1), TOGETHER)])

    return encoded.withColumn("text", text("ids"))
