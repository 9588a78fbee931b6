"""Intermediate tables written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.session import run_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back.

    The result no longer depends on the plan that made it: rows keep their
    values when a later task is run again, and a lost executor costs no more
    than a reread. The shuffle files of the write are removed as it ends.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/rows"
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
