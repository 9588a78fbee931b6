"""Token counts that are computed once per distinct text.

Counts are kept in a cache table under the digest of the text and the version
of the tokenizer. A run joins its documents with the cache, encodes each
distinct text that is missing once, and appends the new counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.tokens import Tokenizer

CACHE = "digest binary, n_tokens long"


def read_cache(spark: SparkSession, path: str, version: str, wanted: DataFrame) -> DataFrame:
    """Stored counts of the ``wanted`` digests for one tokenizer version.

    The cache is reduced to these before anything is added up, so a few new
    documents don't cost a pass over all stored counts. Runs that appended the
    same text at the same time are no trouble, as their counts agree."""
    try:
        rows = spark.read.schema(CACHE).parquet(f"{path}/version={version}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)         # the first run
    return (rows.join(wanted.select("digest"), "digest", "left_semi")
            .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache: str) -> DataFrame:
    """``docs`` without ``text``, with ``n_bytes`` and ``n_tokens`` of the whole text.

    A null text counts as an empty one. Columns of ``docs`` named like the new
    ones are replaced. ``cache`` is a folder that all executors share; it is
    made by the first run."""
    spark = docs.sparkSession
    encode = tokenizer.send(spark)
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))

    # Equal texts are merged within each task before they move, so a text that
    # fills a third of the table travels once per task.
    texts = docs.groupBy(digest.alias("digest")).agg(F.first(text).alias("text"))
    known = read_cache(spark, cache, tokenizer.version, docs.select(digest.alias("digest")))
    misses = texts.join(known, "digest", "left_anti")

    def count(frames):
        for frame in frames:
            n = np.fromiter((len(encode(t)) for t in frame["text"]), np.int64, len(frame))
            yield pd.DataFrame({"digest": frame["digest"], "n_tokens": n})

    misses.mapInPandas(count, CACHE).write.mode("append").parquet(
        f"{cache}/version={tokenizer.version}")
    keyed = docs.withColumns({"_digest": digest, "n_bytes": F.octet_length(text).cast("long")})
    counts = read_cache(spark, cache, tokenizer.version, keyed.select(F.col("_digest").alias("digest")))
    return (keyed.drop("text", "n_tokens")
            .join(counts.withColumnRenamed("digest", "_digest"), "_digest").drop("_digest"))
