"""Top-k with dense rank numbers.

``orderBy(...).limit(k)`` is planned as ``TakeOrderedAndProject``: every
task keeps its own best ``k`` rows and only those meet in one place, so the
cost does not grow with the number of groups beyond one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int = 20, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k without shared ranks."""
    best = df.orderBy(*order).limit(k)
    # A window over at most k rows.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
