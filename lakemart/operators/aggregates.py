"""Grouped aggregations. Each is one ``groupBy().agg()``, so Spark combines map-side
before the shuffle and a hot group key costs one partial row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: str | Sequence[str], count_of: str | None = None, name: str = "total") -> DataFrame:
    """Rows per group. With ``count_of``, counts non-NULL values of that column instead."""
    counted = F.count(F.col(count_of)) if count_of else F.count(F.lit(1))
    return df.groupBy(*_cols(keys)).agg(counted.alias(name))


def partial_stats(df: DataFrame, keys: str | Sequence[str], measure: str) -> DataFrame:
    """Count, mean, squared deviations, least and greatest value per group: what :func:`merged_stats` puts together."""
    m = F.col(measure)
    spread = F.var_pop(m) * F.count(m)
    return df.groupBy(*_cols(keys)).agg(
        F.count(m).alias("n"), F.avg(m).alias("mean"), spread.alias("spread"), F.min(m).alias("least"), F.max(m).alias("most")
    )


def merged_stats(parts: DataFrame, keys: str | Sequence[str], suffix: str, count_of: str | None = None) -> DataFrame:
    """``total``, ``mean_<suffix>``, ``std_<suffix>`` (sample), ``min_<suffix>``, ``max_<suffix>`` from partial statistics of smaller groups.

    So facts can be reduced by a foreign key before a join: only one row for each key meets the dimension.
    With ``count_of``, groups in which that column is NULL total 0.
    """
    counted = F.col("n") if count_of is None else F.when(F.col(count_of).isNotNull(), F.col("n")).otherwise(0)
    total, weighted = F.sum("n"), F.sum(F.col("n") * F.col("mean"))
    squares = F.sum(F.col("spread") + F.col("n") * F.col("mean") * F.col("mean"))
    variance = F.try_divide(F.greatest(squares - weighted * weighted / total, F.lit(0.0)), total - 1)
    return parts.where("n > 0").groupBy(*_cols(keys)).agg(
        F.sum(counted).alias("total"),
        (weighted / total).alias(f"mean_{suffix}"),
        F.sqrt(variance).alias(f"std_{suffix}"),
        F.min("least").alias(f"min_{suffix}"),
        F.max("most").alias(f"max_{suffix}"),
    )


def totals_by(df: DataFrame, keys: str | Sequence[str], measure: str, name: str = "total", rows: str | None = None) -> DataFrame:
    """Sum of ``measure`` as double per group (NULLs ignored; all-NULL gives NULL); optional row count."""
    aggs: list[Column] = [F.sum(F.col(measure).cast("double")).alias(name)]
    if rows:
        aggs.append(F.count(F.lit(1)).alias(rows))
    return df.groupBy(*_cols(keys)).agg(*aggs)


def range_shares(df: DataFrame, conditions: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row: for each ``(name, condition)``, 100 times the share of rows meeting it.

    The denominator is every row, NULLs included, so shares need not sum to
    100. All shares and the count come from a single pass; an empty input
    gives NULLs.
    """
    n = F.count(F.lit(1))
    shares = [
        (F.try_divide(F.sum(F.when(cond, 1).otherwise(0)).cast("double"), n) * 100).alias(name)
        for name, cond in conditions
    ]
    return df.agg(*shares)


def peak_by(df: DataFrame, key: str, measure: str, name: str) -> DataFrame:
    """Largest ``measure`` per ``key``."""
    return df.groupBy(key).agg(F.max(measure).alias(name))
