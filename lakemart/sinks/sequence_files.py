"""Hadoop sequence files of (long, text) pairs, one folder per day partition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1


def fits_int32(key) -> F.Column:
    k = F.col(key) if isinstance(key, str) else key
    return (k >= _INT32_MIN) & (k <= _INT32_MAX)


def write_sequence_files(
    spark: SparkSession,
    pairs: DataFrame,
    path: str,
    staging_path: str,
    partition_cols: tuple[str, ...] = ("year", "month", "day"),
    concurrent_jobs: int = 8,
) -> list[tuple[str, ...]]:
    """Write ``key`` (long) / ``value`` (text) pairs as uncompressed sequence files under
    ``col=value/...`` folders and return the folders written.

    Keys that fit in 32 bits are rejected: they would be stored as a
    different writable class. The pairs are first written partitioned by
    day to ``staging_path``, so each day's sequence files are produced by a
    job that reads only that day's folder.
    """
    keep = pairs.where(F.col("key").isNotNull() & ~fits_int32("key"))
    keep.select("key", "value", *partition_cols).write.mode("errorifexists").partitionBy(*partition_cols).parquet(
        staging_path
    )
    staged = spark.read.schema(
        "key bigint, value string, " + ", ".join(f"{c} string" for c in partition_cols)
    ).parquet(staging_path)
    # One row per day folder: the list of folders is bounded by the calendar, not by the data.
    parts = [tuple(r) for r in staged.select(*partition_cols).distinct().orderBy(*partition_cols).collect()]
    conf = {"mapreduce.output.fileoutputformat.compress": "false"}

    def save(values: tuple[str, ...]) -> None:
        cond = F.lit(True)
        for c, v in zip(partition_cols, values):
            cond = cond & (F.col(c) == v)
        folder = "/".join(f"{c}={v}" for c, v in zip(partition_cols, values))
        staged.where(cond).select("key", "value").rdd.map(lambda r: (r[0], r[1])).saveAsNewAPIHadoopFile(
            f"{path}/{folder}",
            "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
            keyClass="org.apache.hadoop.io.LongWritable",
            valueClass="org.apache.hadoop.io.Text",
            conf=conf,
        )

    # Each folder is its own small job; submit several at once so they share the cluster.
    with ThreadPoolExecutor(max_workers=max(1, min(concurrent_jobs, len(parts)))) as pool:
        list(pool.map(save, parts))
    return parts


def read_sequence_files(
    spark: SparkSession, path: str, parts: list[tuple[str, ...]], partition_cols: tuple[str, ...] = ("year", "month", "day")
) -> DataFrame:
    """Read (long, text) sequence files back from the given partition folders, with their folder values."""
    sc = spark.sparkContext
    schema = "key bigint, value string, " + ", ".join(f"{c} string" for c in partition_cols)
    rdds = []
    for values in parts:
        folder = "/".join(f"{c}={v}" for c, v in zip(partition_cols, values))
        rdd = sc.sequenceFile(f"{path}/{folder}", "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
        rdds.append(rdd.map(lambda kv, vals=values: (int(kv[0]), kv[1], *vals)))
    if not rdds:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(sc.union(rdds), schema)
