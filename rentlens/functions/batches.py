"""Spark's batches in small parts, for Python steps over large texts.

Spark hands Python up to 10,000 rows at once. Results for that many pages, held
together, take several times their size on every core.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa

ROWS_AT_ONCE = 256


def small_parts(data: pa.Array | pd.DataFrame) -> Iterator:
    """``data`` in order, at most ``ROWS_AT_ONCE`` rows each; one part if it is empty."""
    for start in range(0, max(len(data), 1), ROWS_AT_ONCE):
        yield data[start:start + ROWS_AT_ONCE]
