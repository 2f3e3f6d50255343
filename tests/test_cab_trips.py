"""Cab trip reports: expected-result SQL and the hand-computed cases."""

from __future__ import annotations

import pytest

from lakemart.plans import cab_trips
from lakemart.session import load_table
from tests.oracle import assert_same_rows

QUERIES = [
    "monthly_trip_change",
    "monthly_trip_change_by_company",
    "company_revenue_totals",
    "top_revenue_companies",
    "top_revenue_companies_per_month",
    "trip_mile_shares",
]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_expected_sql(spark, sf, name):
    assert_same_rows(getattr(cab_trips, name)(spark, sf), getattr(cab_trips, name.upper() + "_SQL"), sf)


@pytest.mark.parametrize("name", QUERIES)
def test_odd_tables(spark, odd, name):
    assert_same_rows(getattr(cab_trips, name)(spark, odd), getattr(cab_trips, name.upper() + "_SQL"), odd)


def _trips(spark, rows):
    # Made-up trips for the hand-computed cases.
    return spark.createDataFrame(rows, "trip_start_timestamp string, trip_miles float, company string, trip_total float")


def test_mile_shares_example(spark):
    miles = [4.5, 5.0, 15.0, 15.5, 16.0, 25.0, 25.5, 100.0, 101.0, None]
    df = _trips(spark, [("2019-01-01 00:00:00", m, "a", 1.0) for m in miles])
    assert tuple(cab_trips.mile_shares(df).first()) == (10.0, 20.0, 20.0, 10.0)


def test_mile_shares_empty_table(spark):
    assert tuple(cab_trips.mile_shares(_trips(spark, [])).first()) == (None, None, None, None)


def test_monthly_change_skips_missing_months(spark):
    rows = [("2020-01-05 10:00:00", 1.0, "a", 1.0)] * 3 + [("2020-02-05 10:00:00", 1.0, "a", 1.0)] * 5
    rows += [("2020-04-05 10:00:00", 1.0, "a", 1.0)] * 2 + [(None, 1.0, "a", 1.0), ("2020-04-05T10:00:00", 1.0, "a", 1.0)]
    out = [tuple(r) for r in cab_trips.monthly_change(_trips(spark, rows)).collect()]
    assert out == [("2020-01", 3, 0), ("2020-02", 5, 2), ("2020-04", 2, -3), (None, 2, 0)]


def test_top_companies_ties_and_nulls(spark):
    rows = [("2020-01-01 00:00:00", 1.0, f"c{i:02d}", float(i)) for i in range(12)]
    rows += [("2020-01-01 00:00:00", 1.0, "c10 ", 10.0), ("2020-01-01 00:00:00", 1.0, None, 11.0)]
    top = [tuple(r) for r in cab_trips.top_companies(_trips(spark, rows)).collect()]
    assert [r[0] for r in top] == list(range(1, 11))
    # ties at 11.0 put the NULL company first; 'c10 ' with a trailing space is its own company
    assert [r[1] for r in top[:5]] == [None, "c11", "c10", "c10 ", "c09"]


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_report_lines(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(cab_trips.report_lines(load_table(spark, folder, "cab_trips")), cab_trips.TRIP_REPORTS_SQL, folder)
