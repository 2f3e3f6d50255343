"""Staged date partitions: read only finished files, and compact each partition into one file.

A stage folder holds ``date=YYYY-MM-DD`` partitions of opaque text files;
writers mark unfinished files with ``.inprogress`` in the name. Both jobs
work line by line in parallel; no data passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

IN_PROGRESS = ".inprogress"


def read_ready_lines(spark: SparkSession, stage_path: str, marker: str = IN_PROGRESS) -> DataFrame:
    """Every line of every file whose name does not contain ``marker``, with its date folder and file name.

    The partition column stays text (``'2020-12-03'``), lines keep their bytes
    (UTF-8; only a newline ends a line), and a last line without a newline is
    still a line.
    """
    lines = spark.read.schema("value string, date string").option("lineSep", "\n").text(stage_path)
    return lines.where(~F.col("_metadata.file_name").contains(marker)).select(
        "date", F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def compact_partitions(
    spark: SparkSession,
    stage_path: str,
    target_path: str,
    marker: str = IN_PROGRESS,
    files_per_partition: int = 1,
    mode: str = "overwrite",
) -> None:
    """Merge the ready files of each date partition into ``files_per_partition`` file(s) under the same
    folder name in ``target_path``.

    Only dates that have a ready file are written, and only those target
    partitions are replaced (dynamic overwrite), so other target partitions
    stay as they are and a rerun changes nothing. Staged files are kept.
    One file per partition means one writing task per date; for a very large
    date raise ``files_per_partition`` to spread it over several tasks.
    ``mode='append'`` adds files to existing target partitions instead, for
    callers that empty the stage between runs.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', got {mode!r}")
    lines = read_ready_lines(spark, stage_path, marker).select("date", F.col("line").alias("value"))
    if files_per_partition > 1:
        spread = F.pmod(F.xxhash64("value"), F.lit(files_per_partition))
        lines = lines.repartition("date", spread)
    else:
        lines = lines.repartition("date")
    writer = lines.write.mode(mode).partitionBy("date")
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.text(target_path)


def read_partitioned_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a ``date=...`` partitioned text folder, with the date as text."""
    lines = spark.read.schema("value string, date string").option("lineSep", "\n").text(path)
    return lines.select("date", F.col("value").alias("line"))
