"""Tables that grow by merging: the trip table, the history of users, and the live sales board."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lakemart.session import load_table, work_dir
from lakemart.sources.topics import read_topic, read_topic_stream
from lakemart.streaming import sales
from tests.oracle import assert_same_rows


def _users(spark, *rows):
    signup = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(i, f"u{i}", country, signup, "active") for i, country in rows], "user_id bigint, user_name string, country string, signup_ts timestamp_ntz, status string")


def test_board_is_the_same_in_any_batches(spark, sf):
    log, root = read_topic(spark, f"{sf}/shop_event_log.parquet"), work_dir(spark, "board")
    shoppers = load_table(spark, sf, "shop_users")
    for part in (2, 0, 1):  # late purchases come last
        log.where(F.floor(F.col("offset") / 40) % 3 == part).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        stream = read_topic_stream(spark, f"{root}/feed", max_files_per_trigger=1)
        sales.start_board(stream, shoppers, f"{root}/board", f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    assert_same_rows(sales.read_board(spark, f"{root}/board"), sales.LIVE_SALES_SQL, sf, digits=4)


def test_board_counts_a_replayed_batch_once(spark, sf, monkeypatch):
    root = work_dir(spark, "board")

    def stopped(*args):
        merge(*args)
        raise RuntimeError("stopped after the batch was stored")

    merge = sales.merge_rows
    start = lambda: sales.start_board(read_topic_stream(spark, sf, "shop_event_log.parquet"), load_table(spark, sf, "shop_users"), f"{root}/board", f"{root}/checkpoint", {"availableNow": True})
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped after"):
        patch.setattr(sales, "merge_rows", stopped)
        start().awaitTermination()
    start().awaitTermination()
    assert_same_rows(sales.read_board(spark, f"{root}/board"), sales.LIVE_SALES_SQL, sf, digits=4)
