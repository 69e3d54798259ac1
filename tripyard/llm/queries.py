"""The operators applied to whole tables: each function takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import (
    alignment,
    exact_dedup,
    language,
    line_dedup,
    main_text,
    near_dedup,
    neighbours,
    packing,
    pieces,
    token_files,
    whitening,
)
from tripyard.llm.storage import new_folder, stored, tokenizer_definition, tokenizer_path
from tripyard.sources.tables import read_table


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token files and report each document as the files hold it."""
    files = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), files,
                                  tokenizer_definition("byte_bpe_50k.json"))
    return token_files.read_documents(spark, files, with_ids=False)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_definition("word_bpe_49k.json"))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Drop repeated lines from all documents and report each document's lines and remaining text."""
    cleaned = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by equal text and mark the one of each group that stays."""
    return exact_dedup.equal_texts(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a fifth of all documents, told by a checksum of doc_id, is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text of all web pages."""
    return main_text.extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share at least 0.8 of their runs of five words, and mark the one of each group to keep."""
    return near_dedup.near_duplicate_groups(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest embeddings of every twentieth embedding."""
    return neighbours.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into pieces, decode them again, and report ids and whether the text came back."""
    docs = read_table(spark, folder, "documents")
    model = pieces.PieceModel.load(tokenizer_path("piece_bpe_32k.model"))
    decoded = pieces.decode_ids(pieces.encode_texts(docs, model), model)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids",
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of two tokenizers over all documents, and rate each document's links by the whole corpus."""
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        pairs = alignment.TokenPairs.load(tokenizer_definition("byte_bpe_50k.json"), file.read())
    aligned = alignment.align_texts(read_table(spark, folder, "documents"), pairs)
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    digested = stored(aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"), "aligned")
    return alignment.rate_links(digested, pairs).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings along their four main axes; the fit takes each different vector once."""
    return whitening.whiten(whitening.stepped_vectors(read_table(spark, folder, "embeddings")))
