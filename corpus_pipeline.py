"""Clean a table of documents and pack it into training sequences.

Every stage takes the session, the documents its predecessor kept, and the
folder with the tables ``documents``, ``labels`` and ``benchmark``. All but the
last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.decontamination import find_contamination
from rentlens.llm.near_duplicates import without_near_duplicates
from rentlens.llm.packing import pack_documents
from rentlens.llm.queries import END_TOKEN, MAX_TOKENS, documents, fold, tokenizer
from rentlens.llm.repeats import remove_repeats
from rentlens.llm.stored import store
from rentlens.llm.toxicity import fit_toxicity_model, score_toxicity
from rentlens.session import ensure_on_workers
from rentlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are more likely harmless than toxic. Without labels to
    learn from, all stay."""
    ensure_on_workers(spark)
    model = fit_toxicity_model(docs, read_table(spark, folder, "labels").where(~fold(5, 0)))
    return docs.where(score_toxicity(docs, model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document holds already.
    A document of which nothing is left stays, with an empty text."""
    cut = remove_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text"))
                             .otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that share no passage of ten words with a benchmark item."""
    found = find_contamination(docs, read_table(spark, folder, "benchmark"), name="_found")
    return found.where("_found.n_hit = 0").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all documents in sequences of equal length."""
    return pack_documents(docs, tokenizer(), MAX_TOKENS, END_TOKEN)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, writing each result."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
