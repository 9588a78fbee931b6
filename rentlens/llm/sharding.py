"""Reproducible shuffling of a table into shards by a keyed permutation.

Row numbers 0 to n-1 go through a Feistel network, which permutes a power of
four; numbers that fall outside the table are sent through again until they
fall inside. So any row's shard and slot can be computed, and any slot's row
found, without storing the shuffled order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.ordered import number_rows
from rentlens.llm.words import mix

ROUNDS = 6


def _feistel(x: np.ndarray, half: int, keys: np.ndarray, back: bool) -> np.ndarray:
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    left, right = x >> shift, x & mask
    if back:
        for k in keys[::-1]:
            left, right = right ^ (mix(left ^ k) & mask), left
    else:
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
    return (left << shift) | right


def permute(rows, n: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """The place of each row number in a shuffled table of ``n`` rows, or with
    ``back`` the row number at each place."""
    out = np.array(rows, np.uint64)
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003))
    todo = np.arange(len(out))
    while len(todo):
        out[todo] = _feistel(out[todo], half, keys, back)
        todo = todo[out[todo] >= np.uint64(n)]
    return out.astype(np.int64)


def shard_rows(docs: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and gapless ``slot`` to every row.

    Shards differ by at most one row. ``order`` must tell rows apart for the
    result to be reproducible; rows that it leaves equal may trade places.
    Columns of ``docs`` named ``row``, ``shard`` or ``slot`` are replaced."""
    numbered = number_rows(docs.drop("row", "shard", "slot"), *order)
    n = docs.count()

    @F.pandas_udf("long")
    def place(rows: pd.Series) -> pd.Series:
        return pd.Series(permute(rows, n, seed))

    return (numbered.withColumn("_place", place("row"))
            .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
            .drop("_place", "row"))
