"""Named Parquet tables in one folder, read with column pruning left to Catalyst."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. Select columns afterwards; the scan
    only reads what the plan uses."""
    return spark.read.parquet(table_path(folder, name))
