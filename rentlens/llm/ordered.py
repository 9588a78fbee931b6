"""Gapless row numbers over a whole table without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.stored import store


def number_rows(df: DataFrame, *order: str, name: str = "row") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in the order of the given columns, nulls first.

    Rows are range-partitioned and sorted, written once, and numbered from the
    size of each partition; only those sizes visit the driver. Rows that are
    equal in all ``order`` columns are numbered in any order."""
    placed = store(df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_at", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright("_at", 33)
    sizes = sorted(placed.groupBy(part.alias("_part")).count().collect())
    begins, total = [], 0
    for p, n in sizes:
        begins.append((p, total))
        total += n
    offsets = df.sparkSession.createDataFrame(begins, "_part long, _begin long")
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_begin") + within).drop("_part", "_begin", "_at"))
