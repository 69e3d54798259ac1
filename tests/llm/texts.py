"""Small document tables made up for the tests."""

import random

SCHEMA = "text string, extra int, doc_id bigint, lang string, n_lines string, length string"

WORDS = "river stone maple cloud harbour lantern quiet green seven morning carries under bright field wooden".split()


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", "ing", "er", ","]) for _ in range(words))


def documents(spark, texts, ids=None):
    """One row per text, with columns whose names clash with those that operators add."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(t, 1, i, "en", "x", "y") for i, t in zip(ids, texts)], SCHEMA)


#: Null, empty, blank, repeated and very long texts, and white space of all kinds.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "Same text here.", "Same text here.", "same TEXT here.", "x" * 5000,
             sentence(1, 4000), "tabs\tand  double   blanks \n next\n", "é à ß 日本語 ☃ ½ ²", "it's <|endoftext|> they're",
             "a.b,c;d\n\n\ne", "  leading", "trailing  "]
