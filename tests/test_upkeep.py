"""Cart alerts over several batches, cleaned trips for the marts, forecasts, drift and the fare model."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lakemart.plans import fares, flowers, trip_upkeep
from lakemart.session import load_table, work_dir
from tests.oracle import assert_same_rows


def test_forecast_ignores_the_week_itself(spark, sf):
    trips, day = load_table(spark, sf, "yellow_trips"), dt.date(2023, 3, 25)
    assert_same_rows(trip_upkeep.demand_forecast(trips, day), trip_upkeep.TAXI_DEMAND_FORECAST_SQL, sf)
    before = trips.withColumn("tpep_pickup_datetime", F.when(F.col("tpep_pickup_datetime") < F.lit(day), F.col("tpep_pickup_datetime")))
    told = lambda rows: {(r.pulocationid, r.hour_start): r.forecast for r in trip_upkeep.demand_forecast(rows, day).collect()}
    assert told(trips) == told(before)


def test_drift_is_symmetric_and_handles_empty_sides(spark, sf):
    train = load_table(spark, sf, "flower_train")
    feed = train.where("species = 'setosa'")
    drift = lambda a, b: {r.feature: r.drift for r in flowers.feature_drift(a, b).collect()}
    assert drift(train, feed) == drift(feed, train) == drift(train, feed.union(feed))
    assert set(drift(train, train).values()) == {0.0}
    assert [tuple(r)[2:] for r in flowers.feature_drift(train, feed.limit(0)).select("feature", "train_rows", "feed_rows", "feed_mean", "drift").collect()] == [(0, None, None)] * 4
    assert flowers.feature_drift(feed.limit(0), feed.limit(0)).count() == 4


def test_fare_model_is_saved_and_beats_the_mean(spark, sf):
    trips, path = load_table(spark, sf, "cab_trips"), work_dir(spark, "fares")
    report = fares.train_fares(trips, path).first()
    assert report.mean_error <= report.baseline_error / 5
    assert report.test_rows / (report.train_rows + report.test_rows) == pytest.approx(0.3, abs=0.03)
    again = fares.train_fares(trips.union(trips), path).first()
    assert (again.train_rows, again.test_rows) == (report.train_rows, report.test_rows)
    ride = spark.createDataFrame([(4.0, 900)], "trip_miles float, trip_seconds int")
    assert 5 < PipelineModel.load(path).transform(ride).first().estimate < 40
