"""Upkeep of the day archive, and messages that scoring sends: nothing is lost, repeated or out of order."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from lakemart.plans import events, flowers
from lakemart.session import work_dir
from lakemart.sources.topics import read_topic, read_topic_stream
from lakemart.streaming import archives, jobs, scoring


def _bag(frame, *columns):
    return Counter(tuple(r) for r in frame.select(*columns).collect())


def _dense(rows):
    """Whether the offsets of every partition count up from 0."""
    found = {}
    for r in rows:
        found.setdefault(r.partition, []).append(r.offset)
    return all(sorted(x) == list(range(len(x))) for x in found.values())


def _record(day, key, **members):
    return key, json.dumps(members), "2021", "01", day


ARCHIVE = "key bigint, value string, year string, month string, day string"


def test_repeats_are_removed_by_json_value(spark):
    # Made-up records: order of members doesn't matter, types and the day do.
    rows = [_record("01", 1, a=1, b=None), _record("01", 1, b=None, a=1), _record("01", 1, a="1", b=None), _record("01", 2, a=1, b=None)]
    rows += [_record("02", 1, a=1, b=None), (3, "no json", "2021", "01", "01"), (3, "no json", "2021", "01", "01")]
    path = work_dir(spark, "repeats")
    events.write_archive(spark.createDataFrame(rows, ARCHIVE), path)
    untouched = {r[0] for r in events.read_archive(spark, path, [("2021", "01", "02")]).select("_metadata.file_path").collect()}
    assert archives.remove_repeats(spark, path) == {("2021", "01", "01"): 2}
    left = events.read_archive(spark, path)
    assert Counter(r.key for r in left.where("day = '01'").collect()) == {1: 2, 2: 1, 3: 1}
    assert {r[0] for r in left.where("day = '02'").select("_metadata.file_path").collect()} == untouched
    assert archives.remove_repeats(spark, path) == {}


def test_archive_stored_twice_is_repaired(spark, sf):
    once = archives.archive_day_deduplication(spark, sf)
    path = work_dir(spark, "twice")
    for _ in range(2):
        events.write_archive(once, path)
    removed = archives.remove_repeats(spark, path)
    assert sum(removed.values()) == once.count()
    assert _bag(events.read_archive(spark, path), "*") == _bag(once, "*")
    parts = ["event_time", "user_id", "event_type", "category_code", "brand", "price"]
    assert once.count() == events.event_log_decode(spark, sf).select(*parts).distinct().count()


def test_replay_sends_the_published_messages_in_order(spark, sf):
    sent = archives.event_archive_replay(spark, sf)
    columns = ["key", "value", "timestamp"]
    assert _bag(sent, *columns) == _bag(events.event_messages_publish(spark, sf), *columns)
    rows = sorted(sent.collect(), key=lambda r: (r.partition, r.offset))
    assert _dense(rows)
    assert all(a.timestamp <= b.timestamp for a, b in zip(rows, rows[1:]) if a.partition == b.partition)
    homes = {}
    for r in rows:
        if r.key is not None:
            homes.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(x) == 1 for x in homes.values())


def test_replay_of_some_days_continues_the_topic(spark):
    archive, topic = work_dir(spark, "archive"), work_dir(spark, "topic")
    rows = [_record(f"0{d}", d, event_time=f"2021-01-0{d} 10:00:00", user_id=d, event_type="VIEW", price=1.5) for d in (1, 2, 3)]
    events.write_archive(spark.createDataFrame(rows, ARCHIVE), archive)
    days = [("2021", "01", "01"), ("2021", "01", "03")]
    assert archives.replay_archive(spark, archive, topic, "again", 1, days).count() == 2
    assert sorted(r.offset for r in archives.replay_archive(spark, archive, topic, "again", 1).collect()) == [0, 1, 2, 3, 4]


def test_predictions_continue_after_a_restart(spark, sf):
    model, topic, checkpoint = (work_dir(spark, x) for x in ("model", "predictions", "checkpoint"))
    flowers.trained_model(spark, sf, model)
    feed = read_topic(spark, f"{sf}/{scoring.FEED_FILE}")
    folder = work_dir(spark, "feed")
    for half in ("offset % 2 = 0", "offset % 2 = 1"):
        feed.where(half).write.mode("append").parquet(folder)
        scoring.start_predictions(read_topic_stream(spark, folder), model, topic, checkpoint, partitions=3).awaitTermination()
    rows = read_topic(spark, topic).collect()
    assert _dense(rows) and all(r.timestamp is not None for r in rows)
    expected = scoring.train_and_score(spark, sf, train=False, model_path=model)
    assert Counter((bytes(r.key).decode(), bytes(r.value).decode()) for r in rows) == _bag(expected, "key", "value")
    scoring.start_predictions(read_topic_stream(spark, folder), model, topic, f"{checkpoint}-2", partitions=3).awaitTermination()
    twice = read_topic(spark, topic).collect()
    assert _dense(twice) and len(twice) == 2 * len(rows)


def test_predictions_need_a_saved_model(spark, sf):
    with pytest.raises(FileNotFoundError, match="no saved model at"):
        scoring.start_predictions(read_topic_stream(spark, sf, scoring.FEED_FILE), work_dir(spark, "none"), "topic", "checkpoint")


@pytest.mark.parametrize("job", [jobs.archive_day_compaction, archives.archive_day_deduplication, archives.event_archive_replay, scoring.prediction_topic_job])
def test_topics_of_many_files_are_read_whole(spark, data_root, job):
    tables, split = f"{data_root}/sf0.001", work_dir(spark, "tables")
    for name in ("shop_event_log", "flower_feed", "flower_train"):
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(3).write.parquet(f"{split}/{name}.parquet")
    found = _bag(job(spark, split), "key", "value")
    assert found and found == _bag(job(spark, tables), "key", "value")
