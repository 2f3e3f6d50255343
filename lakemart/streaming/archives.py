"""Upkeep of the day archive: removing repeated records, and sending past events again."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions import exact_timestamp
from lakemart.plans.events import ARCHIVE_SCHEMA, EVENT_JSON_SCHEMA, message_columns, read_archive
from lakemart.session import work_dir
from lakemart.sinks.topics import write_topic
from lakemart.sources.topics import read_topic, read_topic_stream
from lakemart.streaming.events import start_archive
from lakemart.streaming.progress import finish_swaps, replace_files

log = logging.getLogger(__name__)

DAY = ["year", "month", "day"]


def _stored_files(rows: DataFrame, path: str) -> DataFrame:
    """``(year, month, day, file)`` of the data files that hold the rows; names are those below ``path``."""
    return rows.select(*DAY, F.regexp_extract(F.col("_metadata.file_path"), "(year=[^/]*/month=[^/]*/day=[^/]*/[^/]+)$", 1).alias("file")).distinct()


def remove_repeats(spark: SparkSession, path: str) -> dict[tuple[str, str, str], int]:
    """Keep one copy of every record of a day folder; returns the number of removed records by day.

    Records are repeats if they have the same key and the same JSON value, whatever the order of
    its members. Only days with repeats are rewritten. A run that is stopped loses nothing, and
    the next one finishes what it began. Files that arrive meanwhile stay.
    """
    finish_swaps(spark, path)
    same = F.coalesce(F.to_json(F.try_parse_json("value")), F.col("value")).alias("same")
    keys = read_archive(spark, path).select(*DAY, "key", F.xxhash64(same).alias("same"))
    repeated = keys.groupBy(*DAY, "key", "same").count().where("count > 1").select(*DAY).distinct().collect()
    if not repeated:
        return {}
    old = [r.file for r in _stored_files(read_archive(spark, path, [tuple(r) for r in repeated]), path).collect()]
    stored = spark.read.schema(ARCHIVE_SCHEMA).option("basePath", path).parquet(*[f"{path}/{file}" for file in old])
    copy = work_dir(spark, "unique-records")
    unique = stored.groupBy(*DAY, "key", same).agg(F.first("value").alias("value"))
    unique.select("key", "value", *DAY).write.parquet(copy)
    kept = spark.read.schema(ARCHIVE_SCHEMA).parquet(copy)
    change = stored.select(*DAY, F.lit(1).alias("n")).union(kept.select(*DAY, F.lit(-1)))
    removed = {tuple(row[:3]): row[3] for row in change.groupBy(*DAY).agg(F.sum("n")).collect()}
    replace_files(kept.hint("rebalance", *DAY), path, DAY, old)
    for day, n in sorted(removed.items()):
        log.info("archive day %s: %d repeated records removed", "-".join(day), n)
    return removed


def compact_archive(spark: SparkSession, path: str, days: list[tuple[str, str, str]] | None = None) -> None:
    """Merge the files of each selected day folder of the archive (all when ``days`` is None) into
    one data file holding the same records.

    Only days with several files are touched, so a rerun changes nothing. A run that is stopped
    loses nothing, and the next one finishes what it began. Files that arrive meanwhile stay.
    """
    finish_swaps(spark, path)
    files = _stored_files(read_archive(spark, path, days), path)
    several = files.groupBy(*DAY).agg(F.collect_list("file").alias("files")).where("size(files) > 1").select(F.explode("files")).collect()
    if several:
        old = [r[0] for r in several]
        stored = spark.read.schema(ARCHIVE_SCHEMA).option("basePath", path).parquet(*[f"{path}/{file}" for file in old])
        replace_files(stored.repartition(*DAY), path, DAY, old)


def replay_archive(
    spark: SparkSession, archive_path: str, topic_path: str, topic: str, partitions: int = 4,
    days: list[tuple[str, str, str]] | None = None,
) -> DataFrame:
    """Send the archived events (of some ``days`` only, if given) to a topic again, and return the topic.

    Messages are those that the events were first published with. In each partition they are in
    the order of event times. A topic that exists already is continued.
    """
    parsed = read_archive(spark, archive_path, days).select(F.inline(F.array(F.from_json("value", EVENT_JSON_SCHEMA))))
    events = parsed.withColumn("event_time", exact_timestamp("event_time"))
    # Offsets follow the order of tasks and rows.
    write_topic(events.select(*message_columns()).orderBy("timestamp"), topic_path, topic, partitions)
    return read_topic(spark, topic_path)


# ---- jobs over a folder of tables ---------------------------------------------------------


def _archive(spark: SparkSession, tables_dir: str) -> str:
    root = work_dir(spark, "archive-upkeep")
    stream = read_topic_stream(spark, tables_dir, "shop_event_log.parquet")
    start_archive(stream, f"{root}/archive", f"{root}/quarantine", f"{root}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return f"{root}/archive"


def archive_day_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the event topic, remove re-sent records, and return the archive."""
    path = _archive(spark, tables_dir)
    remove_repeats(spark, path)
    return read_archive(spark, path)


def event_archive_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the event topic, send the archive to a new topic, and return its messages."""
    sent = replay_archive(spark, _archive(spark, tables_dir), work_dir(spark, "replayed-events"), "user_behavior_replay")
    return sent.select("partition", "offset", "key", F.col("value").cast("string").alias("value"), "timestamp")
