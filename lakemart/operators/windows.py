"""Window operators: change from the previous period, ranked top-N per group, tails."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.session import work_dir


def period_change(
    df: DataFrame,
    period: str,
    measure: str,
    name: str = "dynamic",
    by: Sequence[str] = (),
) -> DataFrame:
    """Adds ``measure`` minus its value in the previous period present (0 for the first).

    Periods sort ascending with NULL last; gaps are not filled. Meant for
    aggregated input (one row per period, or per ``by`` group and period):
    without ``by`` the window runs in a single task.
    """
    w = Window.partitionBy(*by).orderBy(F.col(period).asc_nulls_last())
    m = F.col(measure)
    return df.withColumn(name, m - F.coalesce(F.lag(m).over(w), m))


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1 without shared ranks.

    Spark plans this as a group limit that already trims each task's rows
    before the shuffle, so a huge group ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def sequence_numbers(df: DataFrame, group: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... without gathering a group on one task.

    The rows are stored once with the task that wrote them and their place in
    it, because a second evaluation of ``df`` may deal them differently. Each
    task's rows of a group are then numbered, the per-task counts (one row
    per task and group) are turned into starting points by a running sum,
    and each row adds its task's starting point. The order within a group
    follows the input order of tasks and rows. The table of starting points
    is small; adaptive execution measures it and broadcasts it at run time.
    """
    path = work_dir(df.sparkSession, "numbering")
    tagged = df.withColumn("_task", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id())
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    local = tagged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group, "_task").orderBy("_seq")) - 1
    )
    counts = local.groupBy(*group, "_task").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.withColumn(
        "_start",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    return (
        local.join(starts, [*group, "_task"])
        .withColumn(name, (F.col("_start") + F.col("_local")).cast("bigint"))
        .drop("_task", "_seq", "_local", "_start")
    )
