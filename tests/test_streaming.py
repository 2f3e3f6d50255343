"""Event streams, driven file by file with availableNow runs against one checkpoint."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakemart.plans.events import read_archive
from lakemart.streaming.events import late_purchases_so_far, read_serving, start_archive, start_hourly_counts
from lakemart.streaming.jobs import archive_day_compaction, event_day_archive_stream, hourly_purchase_counts
from lakemart.sources.topics import read_topic, read_topic_stream
from tests.oracle import assert_same_rows
from lakemart.plans import events

ONCE = {"availableNow": True}


def _write_batch(folder, n, items, start_offset):
    # Made-up shop events for the test, written as one envelope file per batch.
    rows = []
    for i, (t, kind) in enumerate(items):
        doc = {"event_time": t, "user_id": 1, "event_type": kind, "category_code": "c", "brand": None, "price": 1.5}
        rows.append({"key": None, "value": json.dumps(doc).encode(), "topic": "user_behavior", "partition": 0,
                     "offset": start_offset + i, "timestamp": pd.Timestamp(t, tz="UTC")})
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                        ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
    pq.write_table(pa.Table.from_pandas(pd.DataFrame(rows), schema=schema, preserve_index=False),
                   os.path.join(folder, f"batch-{n}.parquet"))


def test_hourly_counts_close_on_any_event_and_drop_late_rows(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "topic")
    os.makedirs(src)
    batches = [
        [("2021-01-01 01:10:00", "PURCHASE"), ("2021-01-01 01:20:00", "PURCHASE")],
        [("2021-01-01 02:00:30", "VIEW")],
        [("2021-01-01 02:00:40", "PURCHASE")],
        [("2021-01-01 01:30:00", "PURCHASE"), ("2021-01-01 04:00:00", "PURCHASE")],
    ]
    expected_after = [[], [(1, 2)], [(1, 2)], [(1, 2), (2, 1)]]
    offset = 0
    for n, items in enumerate(batches):
        _write_batch(src, n, items, offset)
        offset += len(items)
        q = start_hourly_counts(read_topic_stream(spark, src), f"{root}/serving", f"{root}/ckpt", trigger=ONCE)
        q.awaitTermination()
        got = sorted((r.hour_of_day, r.buy_cnt) for r in read_serving(spark, f"{root}/serving").collect())
        assert got == expected_after[n]
    assert late_purchases_so_far(spark, f"{root}/ckpt") == 1


def test_topic_of_many_files_is_archived_whole(spark):
    tables = tempfile.mkdtemp(prefix="run-")
    for n, topic in enumerate(["shop_event_log.parquet", "shop_event_log.parquet", "other.parquet"]):
        os.makedirs(os.path.join(tables, topic), exist_ok=True)
        _write_batch(os.path.join(tables, topic), n, [("2021-01-01 01:10:00", "PURCHASE"), ("2021-01-02 01:20:00", "VIEW")], 2 * n)
    assert event_day_archive_stream(spark, tables).count() == 4
    for pattern, records in [("shop_*.parquet", 4), ("*.parquet", 6)]:
        out = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
        read_topic_stream(spark, tables, pattern).writeStream.option("checkpointLocation", f"{out}-ckpt").trigger(**ONCE).start(out).awaitTermination()
        assert read_topic(spark, out).count() == records


def test_stream_drops_exactly_the_listed_late_purchases(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "topic")
    os.makedirs(src)
    items = [("2021-01-01 01:10:00", "PURCHASE"), ("2021-01-01 02:00:30", "VIEW")]
    items += [("2021-01-01 01:3%d:00" % n, "PURCHASE") for n in range(4)] + [("2021-01-01 01:40:00", "VIEW")]
    items += [("2021-01-01 02:10:00", "PURCHASE")]
    for n, item in enumerate(items):  # one record in each batch
        _write_batch(src, n, [item], n)
        start_hourly_counts(read_topic_stream(spark, src), f"{root}/serving", f"{root}/ckpt", trigger=ONCE).awaitTermination()
    _write_batch(src, len(items), [("2021-01-01 01:50:00", "PURCHASE")] * 3, len(items))  # three in one batch
    start_hourly_counts(read_topic_stream(spark, src), f"{root}/serving", f"{root}/ckpt", trigger=ONCE).awaitTermination()
    assert [tuple(r)[1:] for r in read_serving(spark, f"{root}/serving").collect()] == [(1, 1)]
    assert late_purchases_so_far(spark, f"{root}/ckpt") == 7
    running = start_hourly_counts(read_topic_stream(spark, src), f"{root}/serving", f"{root}/ckpt", trigger={"processingTime": "1 second"})
    _write_batch(src, 99, [("2021-01-01 01:55:00", "PURCHASE")] * 2, 99)
    running.processAllAvailable()
    assert late_purchases_so_far(spark, f"{root}/ckpt") == 9
    running.stop()
    os.remove(os.path.join(src, "batch-99.parquet"))
    # Records of the test carry event times as timestamps; here they arrive in the order of their offsets.
    decoded = events.decode_events(read_topic(spark, src))[0]
    arrived = decoded.withColumn("arrived", F.timestamp_seconds("offset"))
    assert [r.offset for r in events.late_purchases(arrived).collect()] == [2, 3, 4, 5, 8, 9, 10]


def test_archive_restart_neither_loses_nor_repeats(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "topic")
    os.makedirs(src)
    _write_batch(src, 0, [("2021-01-01 01:10:00", "VIEW"), ("2021-01-02 00:00:00", "PURCHASE")], 0)
    run = lambda: start_archive(read_topic_stream(spark, src), f"{root}/a", f"{root}/q", f"{root}/ckpt", trigger=ONCE)
    run().awaitTermination()
    run().awaitTermination()  # nothing new: a restart writes nothing
    _write_batch(src, 1, [("2021-01-01 00:59:00", "PURCHASE")], 2)  # late event, still archived
    run().awaitTermination()
    got = sorted((r.key, r.year, r.month, r.day) for r in read_archive(spark, f"{root}/a").collect())
    assert got == [(1609451940, "2021", "01", "01"), (1609452600, "2021", "01", "01"), (1609534800, "2021", "01", "02")]


def test_archive_stream_matches_batch_records(spark, sf):
    sql = f"SELECT key, value, year, month, day FROM ({events.EVENT_ARCHIVE_RECORDS_SQL})"
    assert_same_rows(event_day_archive_stream(spark, sf), sql, sf)


def test_both_layers_together(spark, sf):
    from lakemart.session import work_dir
    from lakemart.streaming.jobs import EVENT_TOPIC_FILE, start_event_layers

    root = work_dir(spark, "both-layers")
    for job in start_event_layers(spark, sf, EVENT_TOPIC_FILE, root, trigger=ONCE):
        job.awaitTermination()
    assert_same_rows(read_archive(spark, f"{root}/archive"), events.ARCHIVE_READ_BACK_SQL, sf)
    assert_same_rows(read_serving(spark, f"{root}/serving"), events.HOURLY_PURCHASE_COUNTS_SQL, sf)


def test_compaction_leaves_one_file_per_day(spark, sf):
    df = archive_day_compaction(spark, sf)
    files = df.select("_metadata.file_path", "year", "month", "day").distinct().collect()
    per_day = {}
    for f in files:
        per_day.setdefault((f.year, f.month, f.day), set()).add(f.file_path)
    assert per_day and all(len(v) == 1 for v in per_day.values())
    sql = f"SELECT key, value, year, month, day FROM ({events.EVENT_ARCHIVE_RECORDS_SQL})"
    assert_same_rows(df.select("key", "value", "year", "month", "day"), sql, sf)


def test_hourly_stream_equals_closed_batch_hours(spark, sf):
    assert_same_rows(hourly_purchase_counts(spark, sf), events.HOURLY_PURCHASE_COUNTS_SQL, sf)


def test_stopping_one_layer_leaves_the_other_running(spark):
    from lakemart.streaming.jobs import start_event_layers

    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "topic")
    os.makedirs(src)
    _write_batch(src, 0, [("2021-01-01 01:10:00", "PURCHASE"), ("2021-01-01 03:00:00", "VIEW")], 0)
    archive, counts = start_event_layers(spark, src, None, root, trigger={"processingTime": "1 second"})
    try:
        archive.processAllAvailable()
        counts.processAllAvailable()
        archive.stop()
        assert not archive.isActive and counts.isActive
        _write_batch(src, 1, [("2021-01-01 05:00:00", "VIEW")], 2)
        counts.processAllAvailable()
        assert sorted((r.hour_of_day, r.buy_cnt) for r in read_serving(spark, f"{root}/serving").collect()) == [(1, 1)]
    finally:
        counts.stop()


def test_compaction_with_day_filter_keeps_other_days(spark):
    from lakemart.streaming.archives import compact_archive

    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "topic")
    os.makedirs(src)
    for n in range(3):  # three batches: several files per day folder
        _write_batch(src, n, [(f"2021-01-0{d} 0{n}:00:00", "VIEW") for d in (1, 2)], 10 * n)
        start_archive(read_topic_stream(spark, src), f"{root}/a", f"{root}/q", f"{root}/ckpt", trigger=ONCE).awaitTermination()
    day1, day2 = f"{root}/a/year=2021/month=01/day=01", f"{root}/a/year=2021/month=01/day=02"
    files = lambda d: sorted(f for f in os.listdir(d) if f.endswith(".parquet"))
    before = sorted(tuple(r) for r in read_archive(spark, f"{root}/a").collect())
    untouched = files(day2)
    assert len(files(day1)) == 3
    compact_archive(spark, f"{root}/a", days=[("2021", "01", "01")])
    assert len(files(day1)) == 1 and files(day2) == untouched
    compact_archive(spark, f"{root}/a", days=[("2021", "01", "01")])
    after = sorted(tuple(r) for r in read_archive(spark, f"{root}/a").collect())
    assert after == before


def test_day_filter_prunes_folders(spark, sf):
    from lakemart.plans.events import _archive, daily_counts

    path = _archive(spark, sf)
    plan = daily_counts(read_archive(spark, path, days=[("2021", "01", "03")]))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(day" in plan
