"""Streaming consumers of the shop event topic.

* The **day archive** writes every decodable event as its archive record into
  ``year=/month=/day=`` folders by event time; there is no window, so late
  and out-of-order events are archived too. Records that do not decode go to
  a quarantine folder instead of stopping the job.
* The **hourly purchase count** keeps one counter per open event-time hour,
  with a watermark of the largest event time seen (any event type) minus a
  delay, and appends each hour once the watermark passes its end.

Both keep progress in their own checkpoint, so each restarts on its own and
neither depends on the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.functions import utc_instant_to_wallclock, wallclock_as_utc_instant
from lakemart.plans.events import PURCHASE, archive_records, decode_events, parse_events, split_events
from lakemart.streaming.metrics import TotalsKeeper, last_batch, observed_totals
from lakemart.streaming.progress import stream_id, write_once

# Progress is recorded once per trigger; the archive runs every minute.
ARCHIVE_TRIGGER = {"processingTime": "60 seconds"}


def start_archive(
    log_stream: DataFrame,
    archive_path: str,
    quarantine_path: str,
    checkpoint: str,
    zone: str = "Europe/Moscow",
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the day archive of a topic stream.

    Each micro-batch is completed in a staging folder, and its files are then
    moved to the day folders, so a batch replayed after a stop at any point
    is stored once. Several streams may write to one archive, each with a checkpoint of its own.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"{stream_id(batch.sparkSession, checkpoint)}-{batch_id}"
        # Both outputs read the parsed records; keep them for the second one.
        parsed = parse_events(batch).persist()
        try:
            events, rejects = split_events(parsed)
            days = ["year", "month", "day"]
            records = archive_records(events, zone).select("key", "value", *days)
            # Rows of a day go together, so that a batch adds few files; a large day is split over several tasks.
            write_once(records.hint("rebalance", *days), name, archive_path, days)
            write_once(rejects, name, quarantine_path)
        finally:
            parsed.unpersist()

    writer = log_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or ARCHIVE_TRIGGER)).start()


def hourly_purchase_counts(
    log_stream: DataFrame, delay: str = "10 seconds", window: str = "1 hour"
) -> DataFrame:
    """Streaming ``(window_start, hour_of_day, buy_cnt)`` of closed hours holding a purchase.

    Every decoded event moves the watermark, so an hour closes even when
    the next event after it is not a purchase. Windows are aligned to the
    wall clock of the event time.
    """
    events, _ = decode_events(log_stream)
    timed = events.withColumn("_t", wallclock_as_utc_instant("event_time")).withWatermark("_t", delay)
    timed = timed.observe("read", F.count_if(F.col("event_type") == PURCHASE).alias("purchases_read"))
    counts = timed.groupBy(F.window("_t", window)).agg(F.count_if(F.col("event_type") == PURCHASE).alias("buy_cnt"))
    start = utc_instant_to_wallclock(F.col("window.start"))
    closed = counts.where(F.col("buy_cnt") > 0).observe("served", F.sum("buy_cnt").alias("purchases_served"))
    return closed.select(start.alias("window_start"), F.hour(start).cast("bigint").alias("hour_of_day"), "buy_cnt")


def start_hourly_counts(
    log_stream: DataFrame,
    serving_path: str,
    checkpoint: str,
    delay: str = "10 seconds",
    trigger: dict | None = None,
    query_name: str | None = None,
    serving_format: str = "parquet",
    serving_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append each closed hour's purchase count to the serving table, once per hour.

    The default serving table is a Parquet folder written by Spark's
    exactly-once file sink. ``serving_format`` and ``serving_options`` choose
    another append sink (for example a search index whose connector is
    installed); ``serving_path`` is then passed as that sink's path.
    """
    counts = hourly_purchase_counts(log_stream, delay)
    log_stream.sparkSession.streams.addListener(TotalsKeeper(log_stream.sparkSession, checkpoint))
    writer = (
        counts.writeStream.format(serving_format)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .options(**(serving_options or {}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start(serving_path)


SERVING_SCHEMA = "window_start timestamp_ntz, hour_of_day bigint, buy_cnt bigint"


def read_serving(spark: SparkSession, serving_path: str) -> DataFrame:
    return spark.read.schema(SERVING_SCHEMA).parquet(serving_path)


def late_purchases_so_far(spark: SparkSession, checkpoint: str) -> int | None:
    """Purchases that the hourly count dropped because their hour was already emitted.

    ``checkpoint`` is that of the count, which may be running. Each purchase that it read was
    emitted, still waits in the state of its open hour, or was late. The first two figures are
    observed in the stream itself, over its whole life, so the topic isn't read again. None: the
    figures of a batch are lost, because the process ended before they were stored.
    """
    batch = last_batch(spark, checkpoint)
    if batch < 0:
        return 0
    totals = observed_totals(spark, checkpoint, batch)
    if totals is None:
        return None
    state = spark.read.format("statestore").option("batchId", batch).load(checkpoint).select("value.*").toDF("n")
    waiting = state.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return totals["purchases_read"] - totals["purchases_served"] - waiting
