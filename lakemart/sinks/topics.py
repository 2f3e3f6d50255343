"""Topic sinks: JSON messages, envelope folders (batch and stream), and live topics."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.operators.windows import sequence_numbers
from lakemart.session import path_exists
from lakemart.sinks.versions import current_version, publish
from lakemart.streaming.progress import move_in, stage_once


def json_messages(df: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """One message per row whose key and value are the same compact JSON object.

    ``fields`` maps output member names to columns, in member order; NULL
    members are written as ``null``.
    """
    doc = F.to_json(F.struct(*[F.col(c).alias(name) for name, c in fields]), {"ignoreNullFields": "false"})
    return df.select(doc.alias("key"), doc.alias("value"))


def next_offsets(spark: SparkSession, path: str, topic: str) -> dict[int, int]:
    """The offset that comes next in each partition of a topic folder.

    It is read from the topic's ledger. Only a folder that has none yet is scanned, once.
    """
    ledger = current_version(spark, path).notes
    if ledger:
        return {int(k.rpartition("/")[2]): n for k, n in ledger.items() if k.rpartition("/")[0] == f"next/{topic}"}
    if not path_exists(spark, path):
        return {}
    stored = spark.read.schema("topic string, partition int, offset bigint").parquet(path).where(F.col("topic") == topic)
    return dict(stored.groupBy("partition").agg(F.max("offset") + 1).collect())


def numbered_messages(messages: DataFrame, topic: str, partitions: int, starts: dict[int, int]) -> DataFrame:
    """Messages (``key``, ``value`` and optional ``timestamp``) with all columns of the envelope.

    The partition is chosen by hashing the key (keyless messages by the
    value). Offsets follow the order of the rows, go on from ``starts`` and are counted in a distributed way, so a hot
    partition is never numbered by one task.
    """
    key = F.col("key").cast("binary")
    value = F.col("value").cast("binary")
    ts = F.col("timestamp") if "timestamp" in messages.columns else F.current_timestamp()
    spread = F.pmod(F.hash(F.coalesce(key, value)), F.lit(partitions)).cast("int")
    staged = messages.select(key.alias("key"), value.alias("value"), F.lit(topic).alias("topic"),
                             spread.alias("partition"), ts.alias("timestamp"))
    numbered = sequence_numbers(staged, ["topic", "partition"], "offset")
    if starts:
        first = F.create_map(*[F.lit(x) for pair in starts.items() for x in pair])
        numbered = numbered.withColumn("offset", F.col("offset") + F.coalesce(F.try_element_at(first, "partition"), F.lit(0)))
    return numbered.select("key", "value", "topic", "partition", "offset", "timestamp")


def write_topic(messages: DataFrame, path: str, topic: str, partitions: int = 1, batch: tuple[str, int] | None = None) -> None:
    """Append messages to a topic folder, numbered by :func:`numbered_messages`. One writer at a time.

    ``batch`` names a stream and the number of its micro-batch, which is then appended once, however
    often it is sent. The messages are staged, then the topic's ledger notes the offsets that
    come next, then the files move in. So an append reads the ledger, not the topic, and offsets
    stay without gaps over stops and restarts. All appends to such a topic must go through here.
    """
    spark = messages.sparkSession
    stream, number = batch or (uuid.uuid4().hex, 0)
    ledger, name = current_version(spark, path), f"{stream}-{number}"
    noted = ledger.notes.get(f"stream/{stream}", -1) >= number
    starts = {} if noted else next_offsets(spark, path, topic)
    staged = stage_once(messages if noted else numbered_messages(messages, topic, partitions, starts), name, path)
    if not noted:
        sent = spark.read.schema("partition int, offset bigint").parquet(staged)
        ends = starts | dict(sent.groupBy("partition").agg(F.max("offset") + 1).collect())
        notes = {f"next/{topic}/{k}": n for k, n in ends.items()}
        publish(spark, path, ledger, (), notes | ({f"stream/{stream}": number} if batch else {}))
    move_in(spark, staged, name, path)


def write_envelope(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows that already carry every envelope column."""
    records.select(
        F.col("key").cast("binary"), F.col("value").cast("binary"), "topic",
        F.col("partition").cast("int"), F.col("offset").cast("bigint"), F.col("timestamp").cast("timestamp"),
    ).write.mode(mode).parquet(path)


def write_topic_stream(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    topic: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream of messages to an envelope folder, exactly once per checkpoint.

    ``messages`` carry ``key``, ``value``, and the ``partition`` and ``offset`` they get in the
    topic, such as those of the records they were made from: a replayed batch then numbers them
    alike. Offsets may have gaps. The timestamp is the time of sending.
    """
    out = messages.select(
        F.col("key").cast("binary"), F.col("value").cast("binary"), F.lit(topic).alias("topic"),
        "partition", "offset", F.current_timestamp().alias("timestamp"),
    )
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"availableNow": True})).start(path)


def write_kafka_stream(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Append a stream of ``key``/``value`` messages to a live topic (needs the Kafka connector).

    Both may be text or binary and are sent as they are.
    """
    return (
        messages.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
