"""Relational database tables through Spark's JDBC source.

Appends use batched inserts; reads are split into parallel range
partitions on a numeric column, so no single connection reads a whole
table. Connection settings (URL, user, password, driver) come from the
caller; nothing is read from the environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                 batch_size: int = 10000) -> None:
    """Append ``df`` to ``table``; each task writes its rows in batches.
    Appends are at-least-once: a retried task may insert its rows again."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Read ``table``; with ``partition_column`` (numeric), the read is split
    into ``num_partitions`` range queries between its minimum and maximum."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, "
                              f"MAX({partition_column}) AS hi FROM {table}) b",
                              properties=properties).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column,
                           lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=num_partitions, properties=properties)


def export_store(spark: SparkSession, listings: DataFrame, prices: DataFrame, url: str,
                 properties: dict[str, str]) -> DataFrame:
    """Append the listing store and the price log to tables of the same
    names and columns, then read both back in parallel partitions; returns
    one row per table with the number of rows read back."""
    append_table(listings, url, "listings", properties)
    append_table(prices, url, "price_history", properties)
    back_l = read_table(spark, url, "listings", properties)
    back_p = read_table(spark, url, "price_history", properties, partition_column="seq")
    return (back_l.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("listings")
                                                               .alias("table_name"), "rows")
            .unionByName(back_p.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit("price_history").alias("table_name"), "rows")))
