"""Global top-k: a bounded, ordered head of a result with its rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank 1..k (ties never add rows).

    ``orderBy().limit()`` plans as a per-task top-k followed by one merge of
    at most ``k`` rows per task; the rank is then numbered on those ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
