"""Shop event topic jobs: expected-result SQL, decoding edge cases, message formats and offsets."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from lakemart.operators.windows import sequence_numbers
from lakemart.plans import events
from tests.oracle import assert_same_rows

QUERIES = [
    "event_log_decode",
    "event_archive_records",
    "event_messages_publish",
    "topic_last_offsets",
    "topic_partition_tail",
    "purchase_price_distribution_by_country",
    "daily_event_counts_from_archive",
    "hourly_purchase_counts_from_archive",
    "hourly_peak_lowest",
    "hourly_purchase_reconciliation",
]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_expected_sql(spark, sf, name):
    assert_same_rows(getattr(events, name)(spark, sf), getattr(events, name.upper() + "_SQL"), sf)


@pytest.mark.parametrize("name", ["event_log_decode", "purchase_price_distribution_by_country", "topic_partition_tail"])
def test_odd_tables(spark, odd, name):
    assert_same_rows(getattr(events, name)(spark, odd), getattr(events, name.upper() + "_SQL"), odd)


def _log(spark, values, partition=0):
    ts = dt.datetime(2021, 1, 1, 1, 0, 0)
    rows = [(None if v is None else v.encode(), "user_behavior", partition, i, ts) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint, timestamp timestamp")


def _event(t, etype="PURCHASE", **extra):
    doc = {"event_time": t, "user_id": 7, "event_type": etype, "category_code": "a.b", "brand": "x", "price": 100.0}
    doc.update(extra)
    return json.dumps(doc)


def test_decode_rejects_bad_records(spark):
    # Made-up messages covering each way a record can fail to decode.
    values = [
        _event("2021-01-01 01:00:00"),
        _event("2021-01-01 01:00:00", session="s1"),
        '{"event_time":"2021-01-01 01:00:00","user_id":1,"event_type":"VIEW"}',
        _event("2021-01-01T01:00:00"),
        _event("01-01-2021 01:00:00"),
        _event("2021-02-30 01:00:00"),
        '{"event_time":"2021-01-01 01:00:00","user_id":1,"event_ty',
        "",
        None,
        _event("2021-01-01 01:00:00") + " trailing",
        _event("2021-01-01 01:00:00") + _event("2021-01-01 01:00:01"),
        "[" + _event("2021-01-01 01:00:00") + "]",
    ]
    good, bad = events.decode_events(_log(spark, values))
    got = sorted(r.offset for r in good.collect())
    assert got == [0, 1, 2]
    assert sorted(r.offset for r in bad.collect()) == [3, 4, 5, 6, 7, 8, 9, 10, 11]
    missing = good.where("offset = 2").first()
    assert missing.brand is None and missing.price is None


def test_decode_can_fail_fast(spark):
    good, _ = events.decode_events(_log(spark, [_event("2021-01-01 01:00:00"), "{cut"]), on_error="fail")
    with pytest.raises(Exception):
        good.collect()


def test_archive_record_example(spark):
    good, _ = events.decode_events(_log(spark, [_event("2021-01-01 01:00:00", brand=None)]))
    rec = events.archive_records(good).first()
    assert rec.key == 1609452000
    assert (rec.year, rec.month, rec.day) == ("2021", "01", "01")
    value = json.loads(rec.value)
    assert value["dt"] == "2021-01-01T01:00" and value["brand"] is None and len(value) == 7


def test_message_format(spark):
    good, _ = events.decode_events(_log(spark, [_event("2021-01-01 01:00:05", brand=None, user_id=-1)]))
    msg = events.event_messages(good).first()
    assert msg.key == bytes([255] * 8)
    assert msg.value == (
        '{"event_time": "2021-01-01 01:00:05", "user_id": -1, "event_type": "PURCHASE", '
        '"category_code": "a.b", "brand": "null", "price": 100.0}'
    )


def test_tail_and_offsets_with_gaps(spark):
    rows = [(None, b"v", "t", p, o, dt.datetime(2021, 1, 1)) for p, offs in [(0, [1, 5, 9, 20, 21, 40, 41]), (1, [3])] for o in offs]
    log = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    tail = [(r.partition, r.offset, r.rank) for r in events.partition_tail(log, 5).collect()]
    assert tail == [(0, 41, 1), (0, 40, 2), (0, 21, 3), (0, 20, 4), (0, 9, 5), (1, 3, 1)]
    assert sorted(tuple(r) for r in events.last_offsets(log).collect()) == [("t", 0, 41), ("t", 1, 3)]


def test_sequence_numbers_are_dense_per_group(spark):
    df = spark.range(0, 5000).withColumn("g", (F.col("id") % 3).cast("int")).repartition(7)
    numbered = sequence_numbers(df, ["g"], "n").groupBy("g").agg(
        F.min("n").alias("lo"), F.max("n").alias("hi"), F.countDistinct("n").alias("k"), F.count("*").alias("c")
    )
    for r in numbered.collect():
        assert r.lo == 0 and r.hi == r.c - 1 and r.k == r.c


def test_late_purchases_brute_force(spark):
    times = ["2021-01-01 01:10:00", "2021-01-01 02:00:30", "2021-01-01 01:50:00", "2021-01-01 02:00:35", "2021-01-01 01:59:59"]
    kinds = ["PURCHASE", "VIEW", "PURCHASE", "VIEW", "PURCHASE"]
    good, _ = events.decode_events(_log(spark, [_event(t, k) for t, k in zip(times, kinds)]))
    late = [r.offset for r in events.late_purchases(good, delay_seconds=10).collect()]
    # After offset 1 the watermark is 02:00:20, past the end of hour 01:00, so offsets 2 and 4 are late.
    assert late == [2, 4]


def test_lowest_peaks(spark):
    rows = [(1, 5), (1, 2), (2, 1), (3, 7), (4, 1), (5, 3), (6, 2)]
    hourly = spark.createDataFrame(rows, "hour_of_day bigint, buy_cnt bigint")
    out = [tuple(r) for r in events.lowest_peaks(hourly).collect()]
    assert out == [(1, 2, 1), (2, 4, 1), (3, 6, 2), (4, 5, 3), (5, 1, 5)]


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_quarantine_matches_expected_sql(spark, request, tables):
    d = request.getfixturevalue(tables)
    assert_same_rows(events.event_quarantine_records(spark, d), events.EVENT_QUARANTINE_RECORDS_SQL, d)


def test_hourly_peaks_match_expected_sql(spark, sf):
    assert_same_rows(events.hourly_purchase_peaks(spark, sf), events.HOURLY_PURCHASE_PEAKS_SQL, sf)


def test_decode_modes(spark):
    log = _log(spark, [_event("2021-01-01 01:00:00"), "{cut"])
    good, bad = events.decode_events(log, on_error="drop")
    assert good.count() == 1 and bad.count() == 0
    with pytest.raises(ValueError):
        events.decode_events(log, on_error="ignore")


def test_late_purchases_across_partitions_and_blocks(spark):
    rnd = random.Random(11)
    base = dt.datetime(2021, 1, 1)
    rows = []
    for offset in range(60):
        for partition in range(3):
            t = base + dt.timedelta(seconds=offset * 90 + rnd.randint(-4000, 600))
            arrived = base + dt.timedelta(seconds=offset // 4)  # several records share a timestamp
            rows.append((partition, offset, t, rnd.choice(["PURCHASE", "VIEW"]), 1, 2.0, arrived))
    df = spark.createDataFrame(
        rows,
        "partition int, offset bigint, event_time timestamp_ntz, event_type string, user_id bigint, price double, arrived timestamp",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several blocks
    try:
        got = [(r.partition, r.offset) for r in events.late_purchases(df).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected, seen = [], dt.datetime.min
    for partition, offset, t, kind, *_ in sorted(rows, key=lambda r: (r[-1], r[0], r[1])):
        end = t.replace(minute=0, second=0) + dt.timedelta(hours=1)
        if kind == "PURCHASE" and end + dt.timedelta(seconds=10) <= seen:
            expected.append((partition, offset))
        seen = max(seen, t)
    assert got == sorted(expected) and expected
