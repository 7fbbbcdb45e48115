"""Joins whose broadcast side is size-checked.

A dimension or ban list is broadcast only after counting it against a row
limit; beyond the limit the join stays a shuffle join, where adaptive
execution can still split skewed partitions.

Left to itself, Spark broadcasts by estimated size.  It takes a table for as
large as its compressed files, and rows made by ``explode`` for as few as those
before, so it may send millions of rows through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_join(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it is small."""
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return shuffled_join(big, small, on, how)


def shuffled_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join two sides that both grow with the input; neither is ever broadcast."""
    return left.join(right.hint("merge"), on, how)


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Mark a side whose size is bounded by construction (a top-k result)."""
    return F.broadcast(df)
