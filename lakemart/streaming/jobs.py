"""Event stream jobs over a folder of tables: the topic is the ``shop_event_log`` envelope file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.plans.events import archive_records, decode_events, read_archive
from lakemart.session import work_dir
from lakemart.sinks.sequence_files import read_sequence_files, write_sequence_files
from lakemart.sources.topics import read_topic, read_topic_stream
from lakemart.streaming.archives import compact_archive
from lakemart.streaming.events import late_purchases_so_far, read_serving, start_archive, start_hourly_counts

log = logging.getLogger(__name__)

EVENT_TOPIC_FILE = "shop_event_log.parquet"
ONCE = {"availableNow": True}


def _events_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_stream(spark, tables_dir, EVENT_TOPIC_FILE)


def start_event_layers(
    spark: SparkSession,
    source_folder: str,
    file_glob: str | None,
    root: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the archive and the hourly counts as two independent consumers of one topic.

    Each has its own checkpoint under ``root``; stopping one leaves the other running.
    """
    archive = start_archive(
        read_topic_stream(spark, source_folder, file_glob),
        f"{root}/archive",
        f"{root}/quarantine",
        f"{root}/checkpoints/archive",
        trigger=trigger,
    )
    counts = start_hourly_counts(
        read_topic_stream(spark, source_folder, file_glob),
        f"{root}/serving",
        f"{root}/checkpoints/hourly",
        trigger=trigger,
    )
    return archive, counts


def _served(spark: SparkSession, serving_path: str, checkpoint: str) -> DataFrame:
    """The serving table of an hourly count, after reporting its late purchases."""
    log.warning("hourly purchase counts: %s purchases dropped as late", late_purchases_so_far(spark, checkpoint))
    return read_serving(spark, serving_path).orderBy("window_start")


def event_day_archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "event-archive-stream")
    q = start_archive(
        _events_stream(spark, tables_dir), f"{root}/archive", f"{root}/quarantine", f"{root}/checkpoint", trigger=ONCE
    )
    q.awaitTermination()
    return read_archive(spark, f"{root}/archive")


def hourly_purchase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "hourly-purchases")
    q = start_hourly_counts(
        _events_stream(spark, tables_dir), f"{root}/serving", f"{root}/checkpoint", trigger=ONCE
    )
    q.awaitTermination()
    return _served(spark, f"{root}/serving", f"{root}/checkpoint")


def event_dual_layer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "event-layers")
    archive, counts = start_event_layers(spark, tables_dir, EVENT_TOPIC_FILE, root, trigger=ONCE)
    archive.awaitTermination()
    counts.awaitTermination()
    return _served(spark, f"{root}/serving", f"{root}/checkpoints/hourly")


def archive_day_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "archive-compaction")
    q = start_archive(
        _events_stream(spark, tables_dir), f"{root}/archive", f"{root}/quarantine", f"{root}/checkpoint", trigger=ONCE
    )
    q.awaitTermination()
    compact_archive(spark, f"{root}/archive")
    return read_archive(spark, f"{root}/archive")


def event_sequence_file_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "event-sequence-files")
    events, _ = decode_events(read_topic(spark, f"{tables_dir.rstrip('/')}/{EVENT_TOPIC_FILE}"))
    records = archive_records(events).withColumn("key", F.col("key") * 1000)
    parts = write_sequence_files(spark, records, f"{root}/archive", f"{root}/staging")
    return read_sequence_files(spark, f"{root}/archive", parts)
