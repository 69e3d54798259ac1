"""Tell the language of texts with one character model per language.

The models are interpolated Kneser-Ney estimates of a character after the four
before it. All languages share sorted arrays of hashed character sequences,
each with one log probability per language, so one search scores a position
for every language. The language of the lowest cross-entropy per character
wins; texts that no language predicts as well as its own labelled texts are
rejected.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 5
BLANK = 32
#: Odd multiplier of the 64-bit sequence hash.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Characters that an unseen one is drawn from.
ALPHABET = 1 << 16
#: Characters scored at a time.
BLOCK = 1 << 17
#: Texts held as code points at a time.
TOGETHER = 200
UNKNOWN = "und"
#: Classes of length, by log2.
LENGTHS = 32
#: Bits per character of a text most of whose letters are unknown; no language accepts more without examples.
STRANGE = 12.0

_LETTERS: list[np.ndarray] = []


def letters(text: str) -> np.ndarray:
    """Code points of the text's letters in lower case; every run of other characters becomes one blank.

    Combining marks count with the letters, but a text of marks alone has none.
    """
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.uint32)
    if not _LETTERS:
        _LETTERS.append(np.array([ord(chr(c).lower()[0]) if unicodedata.category(chr(c))[0] in "LM" else BLANK
                                  for c in range(sys.maxunicode + 1)], np.uint32))
    codes = _LETTERS[0][np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    keep = codes != BLANK
    keep[1:] |= codes[:-1] != BLANK
    return codes[keep]


def padded(codes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.full(ORDER, BLANK, np.uint32), codes])


def sequences(codes: np.ndarray, order: int) -> np.ndarray:
    """Row i holds the `order` characters that end at position i + order - 1."""
    return np.lib.stride_tricks.sliding_window_view(codes, order)


def hashed(rows: np.ndarray) -> np.ndarray:
    """The hash of each row of characters."""
    value = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        value = value * MULTIPLIER + column.astype(np.uint64) + np.uint64(1)
    return value


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted keys, and whether each wanted key is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Level:
    """Sequences of one length over all languages: sorted hashes, log2 probabilities, log2 weights as a context."""

    keys: np.ndarray
    chance: np.ndarray
    weight: np.ndarray


def _estimate(grams: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """One language's estimates from the shortest sequences up: rows, hashes, probabilities, contexts, their weights."""
    levels = [(grams, counts.astype(float))]
    while levels[-1][0].shape[1] > 1:  # shorter ones count the different characters seen before them
        shorter = levels[-1][0][:, 1:]
        _, first, times = np.unique(hashed(shorter), return_index=True, return_counts=True)
        levels.append((shorter[first], times.astype(float)))
    found, lower = [], None
    for rows, times in reversed(levels):
        ones, twos = (times == 1).sum(), (times == 2).sum()
        discount = min(0.95, max(0.1, ones / max(1, ones + 2 * twos)))
        contexts, place = np.unique(hashed(rows[:, :-1]), return_inverse=True)
        total, kinds = np.bincount(place, times), np.bincount(place)
        weight = discount * kinds / total
        if lower is None:
            below = np.full(len(rows), 1 / ALPHABET)
        else:
            below = lower[1][np.searchsorted(lower[0], hashed(rows[:, 1:]))]
        chance = (times - discount) / total[place] + weight[place] * below
        keys = hashed(rows)
        order = np.argsort(keys)
        lower = keys[order], chance[order]
        found.append((rows[order], keys[order], chance[order], contexts, weight))
    return found


class LanguageModel:
    """Scores texts for every language it has learned; also holds how sure and how strict it is."""

    def __init__(self, grams: dict[str, tuple[np.ndarray, np.ndarray]]):
        """grams: for each language, its sequences of ORDER characters and how often each occurs."""
        self.languages = sorted(grams)
        self.levels: list[Level] = []
        self.sharpness = 1.0
        self.limits = np.full((LENGTHS, len(self.languages)), STRANGE)  # highest accepted cross-entropy
        own = [_estimate(*grams[name]) for name in self.languages]
        for n in range(ORDER if own else 0):
            rows = np.concatenate([o[n][0] for o in own])
            keys, first = np.unique(hashed(rows), return_index=True)
            rows = rows[first]
            chance = np.empty((len(keys), len(own)), np.float32)
            for i, levels in enumerate(own):
                _, known, value, contexts, weight = levels[n]
                at, hit = look_up(known, keys)
                context, seen = look_up(contexts, hashed(rows[:, :-1]))
                if n:
                    below = self.levels[-1].chance[np.searchsorted(self.levels[-1].keys, hashed(rows[:, 1:])), i]
                    self.levels[-1].weight[:, i] = self._weights(levels[n], self.levels[-1].keys)
                else:
                    below = np.full(len(keys), -np.log2(ALPHABET))
                chance[:, i] = np.where(hit, np.log2(value[at]), below + np.where(seen, np.log2(weight[context]), 0))
            self.levels.append(Level(keys, chance, np.zeros_like(chance)))

    @staticmethod
    def _weights(level: tuple, keys: np.ndarray) -> np.ndarray:
        at, hit = look_up(level[3], keys)
        return np.where(hit, np.log2(level[4][at]), 0)

    def _block(self, codes: np.ndarray) -> np.ndarray:
        """Log2 probability of each character from place ORDER on, for every language."""
        hashes = [None] + [hashed(sequences(codes, n)) for n in range(1, ORDER + 1)]
        total = np.zeros((len(codes) - ORDER, len(self.languages)), np.float32)
        left = np.arange(len(total))
        for n in range(ORDER, 0, -1):
            level = self.levels[n - 1]
            at, hit = look_up(level.keys, hashes[n][left + ORDER - n + 1])
            total[left[hit]] += level.chance[at[hit]]
            left = left[~hit]
            if n > 1 and len(left):  # unseen: weigh the shorter sequence by the context
                below = self.levels[n - 2]
                at, hit = look_up(below.keys, hashes[n - 1][left + ORDER - n + 1])
                total[left[hit]] += below.weight[at[hit]]
        total[left] -= np.log2(ALPHABET)
        return total

    def entropies(self, texts: list[np.ndarray]) -> np.ndarray:
        """Bits per character of each text (as from letters()) in every language; infinite for an empty one."""
        sums = np.zeros((len(texts), len(self.languages)))
        waiting, owners, size = [], [], 0

        def score() -> None:
            bits = self._block(np.concatenate(waiting))
            # The blanks between texts belong to none.
            at = 0
            for owner, codes in zip(owners, waiting):
                sums[owner] -= bits[at:at + len(codes) - ORDER].sum(0, dtype=np.float64)
                at += len(codes)

        for i, codes in enumerate(texts):
            codes = padded(codes)
            for start in range(0, len(codes) - ORDER, BLOCK):
                piece = codes[start:start + BLOCK + ORDER]
                waiting.append(piece)
                owners.append(i)
                size += len(piece)
                if size >= BLOCK:
                    score()
                    waiting, owners, size = [], [], 0
        if waiting:
            score()
        lengths = np.array([len(t) for t in texts], float)[:, None]
        return np.divide(sums, lengths, out=np.full_like(sums, np.inf), where=lengths > 0)

    def decide(self, entropies: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For texts with letters: number of the best language, its share of belief, whether it is rejected."""
        best = entropies.argmin(1)
        lowest = entropies.min(1)
        belief = 1 / np.exp2((lowest[:, None] - entropies) * self.sharpness).sum(1)
        return best, belief, lowest > self.limits[np.log2(np.maximum(lengths, 1)).astype(int), best]

    def beginnings(self, text: np.ndarray, language: int) -> np.ndarray:
        """Bits per character of the text's first 1, 2, 4, ... characters in one language; nan where it is shorter."""
        bits = np.full(LENGTHS, np.nan)
        cuts = [text[:1 << k] for k in range(len(text).bit_length())]
        bits[:len(cuts)] = self.entropies(cuts)[:, language]
        return bits

    def calibrate(self, entropies: np.ndarray, truth: np.ndarray, beginnings: np.ndarray) -> None:
        """Set sharpness and limits from labelled texts that the counts have not seen."""
        if not len(truth):
            return
        def loss(sharpness: float) -> float:
            belief = np.exp2((entropies.min(1)[:, None] - entropies) * sharpness)
            return -np.log(belief[np.arange(len(truth)), truth] / belief.sum(1) + 1e-6).mean()
        self.sharpness = min((2.0 ** k for k in range(-2, 9)), key=loss)
        # Short texts vary more, so each length has its limit: what nearly all texts of the language cost after so many
        # characters, and 1.25 bits, which texts with passages in another language need. Few texts get two bits; lengths
        # without any take the limit of the next shorter one.
        for i in range(len(self.languages)):
            limit = STRANGE
            for k in range(LENGTHS):
                own = beginnings[truth == i, k]
                own = own[~np.isnan(own)]
                if len(own) >= 20:
                    limit = np.quantile(own, 0.99, method="lower") + 1.25
                elif len(own):
                    limit = min(limit, own.max() + 2)
                self.limits[k, i] = limit


def learn_languages(docs: DataFrame, texts_per_language: int = 1500) -> LanguageModel:
    """Learn from rows of docs (doc_id, text, lang), about `texts_per_language` of each language.

    The rows are chosen by a hash of doc_id, so the sample is spread over the
    whole table and stays the same size however long the table is. A fifth of
    them sets sharpness and limits. Rows without text, lang or doc_id are
    skipped.
    """
    docs = docs.select("doc_id", "text", "lang").where("doc_id is not null and text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    draw = (F.xxhash64("doc_id", F.lit("sample")) % 1_000_003 + 1_000_003) % 1_000_003
    share = F.lit(0.0)
    for name, size in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, texts_per_language / size)).otherwise(share)
    sample = docs.withColumn("__draw", draw).where(F.col("__draw") < share * 1_000_003)
    checked = F.col("__draw") % 5 == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                codes = letters(text.as_py())
                if len(codes):
                    rows = sequences(padded(codes), ORDER)
                    _, first, times = np.unique(hashed(rows), return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(first), pa.string()),
                        "gram": pa.array([r.tobytes() for r in rows[first].astype("<u4")], pa.binary()),
                        "n": pa.array(times, pa.int64())})

    counted = (sample.where(~checked).select("lang", "text").mapInArrow(count, "lang string, gram binary, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    grams = {}
    for lang in counted["lang"].unique().to_pylist():
        own = counted.filter(pc.equal(counted["lang"], lang))
        grams[lang] = (np.frombuffer(b"".join(own["gram"].to_pylist()), "<u4").reshape(-1, ORDER), own["n"].to_numpy())
    model = LanguageModel(grams)
    if not model.languages:
        return model
    held = sample.where(checked).select("text", "lang").where(F.col("lang").isin(model.languages))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = shared.value
            texts = [letters(t.as_py()) for t in batch.column("text")]
            own = [known.languages.index(x) for x in batch.column("lang").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "lang": batch.column("lang"), "size": pa.array(map(len, texts), pa.int64()),
                "bits": pa.array(list(known.entropies(texts)), pa.list_(pa.float64())),
                "starts": pa.array([known.beginnings(t, i) for t, i in zip(texts, own)], pa.list_(pa.float64()))})

    scored = held.mapInArrow(score, "lang string, size bigint, bits array<double>, starts array<double>")
    scored = scored.where("size > 0").toPandas()
    model.calibrate(np.array(scored["bits"].tolist()).reshape(len(scored), -1),
                    np.array([model.languages.index(x) for x in scored["lang"]], int),
                    np.array(scored["starts"].tolist(), float).reshape(len(scored), LENGTHS))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs with lang_pred, score (0 to 1) and rejected; only the text is looked at.

    A text that is null or has no letter is "und" with score 0 and rejected, as
    is every text if the model has learned no language. A rejected text that
    has letters still names its nearest language. Columns of these three names
    in docs are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def some(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        codes = [letters(t) if t else np.zeros(0, np.uint32) for t in texts]
        rows = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "rejected": True}, index=range(len(codes)))
        real = np.array([i for i, c in enumerate(codes) if known.languages and (c != BLANK).any()], int)
        if len(real):
            chosen = [codes[i] for i in real]
            best, belief, rejected = known.decide(known.entropies(chosen), np.array([len(c) for c in chosen]))
            rows.loc[real, "lang_pred"] = np.array(known.languages, object)[best]
            rows.loc[real, "score"] = belief
            rows.loc[real, "rejected"] = rejected
        return rows

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([some(texts[i:i + TOGETHER]) for i in range(0, max(1, len(texts)), TOGETHER)], ignore_index=True)

    added = ("lang_pred", "score", "rejected")
    kept = [c for c in docs.columns if c.lower() not in added]
    return docs.select(*kept, predict("text").alias("__found")).select(*kept, *[f"__found.{c}" for c in added])
