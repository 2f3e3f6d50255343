"""Rows must neither vanish nor repeat: topics fed by a shuffle, wide CSV files, replayed batches."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakemart.functions import time_of_day
from lakemart.plans import events
from lakemart.sinks.topics import next_offsets, write_topic
from lakemart.sources.catalog import register_table
from lakemart.sources.topics import ENVELOPE_SCHEMA, read_topic_stream
from lakemart.streaming import archives, progress
from lakemart.streaming.events import start_archive


def test_topic_keeps_all_rows_of_a_shuffled_input_and_goes_on_counting(spark, tmp_path):
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        ids = spark.range(200_000).select(F.col("id").cast("string").alias("key"), F.rand().alias("r"))
        shuffled = ids.groupBy("key", F.col("key").alias("value")).agg(F.max("r").alias("r")).drop("r")
        for _ in range(2):
            write_topic(shuffled, str(tmp_path / "t"), "t", 3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert stored.select("key").distinct().count() == 200_000
    for r in stored.groupBy("partition").agg(F.count("*").alias("n"), F.countDistinct("offset").alias("d"), F.max("offset").alias("m")).collect():
        assert r.n == r.d == r.m + 1


@pytest.fixture
def stop_moving(monkeypatch):
    """Ends the run at the given move of a file."""
    real = progress.file_system

    def at(stop_after: int) -> None:
        moved = []

        class Stopping:
            def __init__(self, fs):
                self.fs = fs

            def __getattr__(self, name):
                return getattr(self.fs, name)

            def rename(self, *paths):
                if len(moved) == stop_after:
                    raise KeyboardInterrupt
                moved.append(paths)
                return self.fs.rename(*paths)

        monkeypatch.setattr(progress, "file_system", lambda spark, path: (Stopping(real(spark, path)[0]), real(spark, path)[1]))

    yield at
    monkeypatch.undo()


@pytest.mark.parametrize("stop_after", [0, 1, 3])
def test_batch_stopped_while_files_move_is_stored_once(spark, tmp_path, stop_moving, stop_after):
    target = str(tmp_path / "archive")
    batch = spark.range(40).withColumn("day", (F.col("id") % 4).cast("string")).repartition(2)
    stop_moving(stop_after)
    with pytest.raises(KeyboardInterrupt):
        progress.write_once(batch, "0", target, ["day"])
    stop_moving(-1)
    for _ in range(2):
        progress.write_once(batch, "0", target, ["day"])
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == list(range(40))


@pytest.mark.parametrize("stop_after", [0, 1, 2, 3, 5])
def test_compaction_stopped_at_any_point_keeps_every_record(spark, tmp_path, stop_moving, stop_after):
    path = str(tmp_path / "archive")
    rows = [(i, f"v{i % 7}", "2021", "01", f"0{1 + i % 2}") for i in range(20)]
    for _ in range(2):
        events.write_archive(spark.createDataFrame(rows, events.ARCHIVE_SCHEMA), path)
    stop_moving(stop_after)
    with pytest.raises(KeyboardInterrupt):
        archives.compact_archive(spark, path)
    assert {tuple(r) for r in events.read_archive(spark, path).collect()} == set(rows)
    stop_moving(-1)
    archives.compact_archive(spark, path)
    stored = events.read_archive(spark, path)
    assert sorted(tuple(r) for r in stored.collect()) == sorted(rows * 2)
    assert stored.select("_metadata.file_path").distinct().count() == 2


def test_streams_with_checkpoints_of_their_own_share_archive_and_quarantine(spark, tmp_path):
    # Made-up messages; one of each feed doesn't decode.
    archive, quarantine = f"{tmp_path}/archive", f"{tmp_path}/quarantine"
    for feed in ("a", "b"):
        values = [f'{{"event_time": "2021-01-01 0{h}:00:00", "brand": "{feed}"}}' for h in range(3)] + [f"no json {feed}"]
        spark.createDataFrame([(None, v.encode(), "t", 0, i, None) for i, v in enumerate(values)], ENVELOPE_SCHEMA).write.parquet(f"{tmp_path}/{feed}")
        for _ in range(2):
            stream = read_topic_stream(spark, f"{tmp_path}/{feed}")
            start_archive(stream, archive, quarantine, f"{tmp_path}/checkpoint-{feed}", trigger={"availableNow": True}).awaitTermination()
    assert sorted(json.loads(r.value)["brand"] for r in events.read_archive(spark, archive).collect()) == ["a"] * 3 + ["b"] * 3
    assert sorted(r.value for r in spark.read.parquet(quarantine).collect()) == ["no json a", "no json b"]


def test_topic_offsets_come_from_the_ledger(spark, tmp_path):
    path = str(tmp_path / "topic")
    messages = spark.range(30).select(F.col("id").cast("string").alias("key"), F.lit("v").alias("value"))
    for batch in (None, ("one", 0), ("one", 0), ("two", 0), ("one", 1), None):
        write_topic(messages, path, "t", 3, batch)
    rows = spark.read.parquet(path).groupBy("partition").agg(F.count("*").alias("n"), F.countDistinct("offset").alias("offsets"), F.max("offset").alias("last")).collect()
    assert sum(r.n for r in rows) == 150 and all(r.n == r.offsets == r.last + 1 for r in rows)
    assert next_offsets(spark, path, "t") == {r.partition: r.n for r in rows}


def test_a_stopped_append_to_a_topic_is_finished_once(spark, tmp_path, stop_moving):
    path = str(tmp_path / "topic")
    messages = spark.range(30).select(F.col("id").cast("string").alias("key"), F.lit("v").alias("value"))
    stop_moving(0)
    with pytest.raises(KeyboardInterrupt):
        write_topic(messages, path, "t", 1, ("one", 0))
    stop_moving(-1)
    for number in (0, 1):
        write_topic(messages, path, "t", 1, ("one", number))
    assert sorted(r.offset for r in spark.read.parquet(path).collect()) == list(range(60))


def test_members_of_another_type_become_null(spark):
    # Made-up messages with user ids and prices of unusual types.
    members = ['"user_id": "7", "price": 1.5', '"user_id": 7.5, "price": "12.5"', '"user_id": 7, "price": "NaN"', '"user_id": 7, "price": 2']
    values = [f'{{"event_time": "2021-01-01 01:00:00", {m}, "brand": "b"}}' for m in members]
    values += ['{"event_time": "2021-01-01 01:00:00\\n"}']
    rows = [("t", 0, i, v.encode(), None) for i, v in enumerate(values)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary, timestamp timestamp")
    decoded, rejected = events.decode_events(log)
    found = {r.offset: (r.user_id, r.price, r.brand) for r in decoded.collect()}
    assert found == {0: (None, 1.5, "b"), 1: (None, None, "b"), 2: (7, None, "b"), 3: (7, 2.0, "b")}
    assert [(r.offset, r.reason) for r in rejected.collect()] == [(4, "bad_event_time")]


def test_wall_clock_text_ignores_clock_changes_of_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        when = spark.range(1).select(F.lit("2023-03-12 02:30:00").cast("timestamp_ntz").alias("event_time"))
        assert when.select(time_of_day("event_time")).first()[0] == "02:30:00"
        event = when.selectExpr("0 partition", "0L offset", "event_time", "1L user_id", "'VIEW' event_type", "'c' category_code", "'b' brand", "1D price", "'x' event_text")
        assert json.loads(events.archive_records(event).first().value)["dt"] == "2023-03-12T02:30"
        message = events.event_messages(event).first()
        assert json.loads(message.value)["event_time"] == "2023-03-12 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_managed_table_is_not_replaced(spark, tmp_path):
    spark.sql("CREATE TABLE kept_table USING parquet AS SELECT 1 AS x")
    try:
        with pytest.raises(ValueError, match="managed"):
            register_table(spark, "kept_table", "x int", "parquet", str(tmp_path))
        assert spark.table("kept_table").count() == 1
    finally:
        spark.sql("DROP TABLE kept_table")


def test_published_time_is_kept(spark, tmp_path):
    when = dt.datetime(2021, 1, 1, 5)
    write_topic(spark.createDataFrame([("k", "v", when)], "key string, value string, timestamp timestamp"), str(tmp_path / "t"), "t")
    assert spark.read.parquet(str(tmp_path / "t")).first().timestamp == when
