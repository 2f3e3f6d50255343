"""Results must not depend on the session time zone: wall-clock columns are timestamp_ntz."""

from __future__ import annotations

import pytest

from lakemart.plans import events
from lakemart.streaming import jobs
from tests.oracle import assert_same_rows


@pytest.fixture()
def half_hour_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_stream_counts_in_another_session_zone(spark, sf, half_hour_zone):
    assert_same_rows(jobs.hourly_purchase_counts(spark, sf), events.HOURLY_PURCHASE_COUNTS_SQL, sf)
