"""Top-k selection.

``top_k_per_group`` filters ``row_number() <= k``; Spark plans that as a
WindowGroupLimit, so each map task keeps at most k rows per group before the
shuffle and a hot group never reaches one task whole.  Orderings always end on
an id so ties cut the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols, order_cols: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_cols`` order."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order_cols: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` with a 1-based rank (a TakeOrderedAndProject plan).

    ``k`` rows end up in one partition, which is bounded by ``k``.
    """
    w = Window.orderBy(*order_cols)
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn(rank_col, F.row_number().over(w))
