"""The corpus operators applied to the whole ``documents`` table of a folder.

Each function takes a session and the folder that holds ``documents``,
``labels`` and ``benchmark`` as Parquet tables, and returns one row per
document (or per piece of one) with figures that describe the result. The
tokenizer's rank file lies in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.decontamination import find_contamination
from rentlens.llm.fingerprints import fingerprint_documents
from rentlens.llm.language import fit_language_model, identify_language
from rentlens.llm.mixture import pack_mixture
from rentlens.llm.near_duplicates import group_near_duplicates
from rentlens.llm.packing import pack_documents
from rentlens.llm.repeats import remove_repeats
from rentlens.llm.sharding import shard_rows
from rentlens.llm.token_counts import count_tokens
from rentlens.llm.token_files import read_documents, write_sequences
from rentlens.llm.tokens import Tokenizer
from rentlens.llm.toxicity import fit_toxicity_model, score_toxicity
from rentlens.session import ensure_on_workers, run_dir
from rentlens.sources.tables import read_table

MAX_TOKENS = 1024
END_TOKEN = 2


def documents(spark: SparkSession, folder: str) -> DataFrame:
    ensure_on_workers(spark)
    return read_table(spark, folder, "documents")


def tokenizer() -> Tokenizer:
    return Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def fold(parts: int, held: int) -> Column:
    """True for the documents kept out of training."""
    crc = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.pmod(crc, F.lit(parts)) == held


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = documents(spark, folder)
    model = fit_language_model(docs.where(~fold(4, 2)))
    return (docs.withColumn("_found", identify_language(docs, model))
            .select("doc_id", fold(4, 2).alias("held_out"), F.col("_found.language").alias("lang_pred"),
                    "_found.score", "_found.ambiguous"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one sequence."""
    counted = count_tokens(documents(spark, folder).select("doc_id", "text"), tokenizer(),
                           run_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = documents(spark, folder)
    model = fit_toxicity_model(docs, read_table(spark, folder, "labels").where(~fold(5, 0)))
    return (docs.withColumn("score", score_toxicity(docs, model))
            .select("doc_id", fold(5, 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a passage of ten benchmark words."""
    found = find_contamination(documents(spark, folder).select("doc_id", "text"),
                               read_table(spark, folder, "benchmark"))
    items = F.col("contamination.items")
    return found.select(
        "doc_id", "contamination.n_words", "contamination.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible shuffle of all documents into eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(docs, ["doc_id", "text_crc32", "size"], shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document and its place in a sequence of 1024 tokens."""
    return pack_documents(documents(spark, folder), tokenizer(), MAX_TOKENS, END_TOKEN)


def mixed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document and its place in a sequence of 1024 tokens
    that holds all sources in proportion."""
    return pack_mixture(documents(spark, folder), tokenizer(), MAX_TOKENS, end=0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its group of near duplicates."""
    return group_near_duplicates(documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a version with another ending."""
    return fingerprint_documents(documents(spark, folder))


def token_sequence_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token sequences and describe what the files hold."""
    out = run_dir(spark, "sequences")
    return read_documents(write_sequences(documents(spark, folder), tokenizer(), out,
                                          END_TOKEN), out)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 words or more seen before it."""
    kept = remove_repeats(documents(spark, folder).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
