"""From raw documents to packed training sequences.

Texts without a recognisable language go, lines that many documents repeat stay
in one of them, near-duplicate documents are reduced to one, and what is left
is packed into sequences of 2048 tokens. Each stage is written to the shared
folder before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import language, line_dedup, near_dedup, packing
from tripyard.llm.storage import stored, tokenizer_definition
from tripyard.sources.tables import read_table


def keep_columns(docs: DataFrame, added: set[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `step` makes of docs, with the columns of docs alone; those named like one that `step` adds keep their values."""
    own = {c: f"__own_{i}" for i, c in enumerate(docs.columns) if c.lower() in added}
    return step(docs.withColumnsRenamed(own)).select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Learn the languages of the labelled documents and drop every document that fits none of them."""
    model = language.learn_languages(docs)
    return keep_columns(docs, {"lang_pred", "score", "rejected"},
                        lambda own: language.identify_languages(own, model).where("not rejected"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take repeated lines out of the texts; n_chars follows the text."""
    def cleaned(own: DataFrame) -> DataFrame:
        return line_dedup.drop_repeated_lines(own).withColumn(
            "n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))

    return keep_columns(docs, {"n_lines", "n_dropped"}, cleaned)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in a training sequence."""
    return packing.pack_documents(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
