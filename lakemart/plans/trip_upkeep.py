"""Raw taxi trips: cleaning them before marts are built, and forecasting the demand of each zone."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions import hour_start
from lakemart.plans.taxi import ZONE_KEY, zone_dimension
from lakemart.session import load_table, work_dir

log = logging.getLogger(__name__)


def checked_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every distinct trip with ``copies``, the number of its rows, and its first ``problem``, if any.

    Problems, in this order: ``missing_time``, ``reversed_time`` (drop-off before pickup),
    ``no_distance`` (NULL, zero or negative) and ``unknown_zone`` (either end NULL or in no row of the zone table).
    """
    known = zone_dimension(zones).select(F.col(ZONE_KEY)).distinct()
    found = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))
    for end in ("pulocationid", "dolocationid"):
        keys = known.select(F.col(ZONE_KEY).alias(f"{end}_key"))
        found = found.join(keys, F.col(end) == F.col(f"{end}_key"), "left")
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    problem = (
        F.when(pickup.isNull() | dropoff.isNull(), "missing_time")
        .when(dropoff < pickup, "reversed_time")
        .when(F.coalesce(F.col("trip_distance") <= 0, F.lit(True)), "no_distance")
        .when(F.col("pulocationid_key").isNull() | F.col("dolocationid_key").isNull(), "unknown_zone")
    )
    return found.select(*trips.columns, "copies", problem.alias("problem"))


def clean_trips(trips: DataFrame, zones: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean trips, in the form of the raw ones, and the others with their problem; returns all of them."""
    spark = trips.sparkSession
    path = work_dir(spark, "checked-trips")
    checked_trips(trips, zones).write.parquet(path)
    checked = spark.read.parquet(path)
    checked.where("problem is null").select(*trips.columns).write.mode("overwrite").parquet(clean_path)
    checked.where("problem is not null").write.mode("overwrite").parquet(quarantine_path)
    for problem, n in sorted(checked.where("problem is not null").groupBy("problem").count().collect()):
        log.warning("taxi trips set aside: %d with %s", n, problem)
    return checked


def demand_forecast(trips: DataFrame, first_day: dt.date, weeks: int = 3) -> DataFrame:
    """``(pulocationid, hour_start, forecast, actual)`` for every location and hour of the week from ``first_day`` on.

    The forecast is the mean number of pickups in the same hour of the ``weeks`` weeks before.
    Each trip counts for the hour of the forecast week that it speaks for, so trips are
    read once and reduced to one row per location and hour before the shuffle.
    """
    back = -F.floor(F.date_diff(F.to_date("tpep_pickup_datetime"), F.lit(first_day)) / 7)
    hour = hour_start("tpep_pickup_datetime") + F.make_dt_interval(days=(7 * F.col("back")).cast("int"))
    told = trips.withColumn("back", back).withColumn("hour", F.when(F.col("back").between(0, weeks), hour))
    cells = told.groupBy("pulocationid", "hour").agg(F.count_if(F.col("back") == 0).alias("actual"), F.count_if(F.col("back") > 0).alias("before"))
    # At most 168 hours for each location.
    known = F.map_from_entries(F.collect_list(F.when(F.col("hour").isNotNull(), F.struct("hour", F.struct("actual", "before")))))
    start = F.lit(dt.datetime.combine(first_day, dt.time())).cast("timestamp_ntz")
    hours = F.explode(F.transform(F.sequence(F.lit(0), F.lit(167)), lambda h: start + F.make_dt_interval(hours=h)))
    grid = cells.groupBy("pulocationid").agg(known.alias("known")).select("pulocationid", "known", hours.alias("hour_start"))
    grid = grid.withColumn("cell", F.try_element_at("known", "hour_start"))
    count = lambda name: F.coalesce(F.col(f"cell.{name}"), F.lit(0))
    return grid.select("pulocationid", "hour_start", (count("before") / weeks).alias("forecast"), count("actual").cast("bigint").alias("actual"))


# ---- jobs over a folder of tables ---------------------------------------------------------


def taxi_trip_cleaning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips, zones = load_table(spark, tables_dir, "yellow_trips"), load_table(spark, tables_dir, "taxi_zones")
    return clean_trips(trips, zones, work_dir(spark, "clean-trips"), work_dir(spark, "trip-quarantine"))


def taxi_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of the last week of March 2023."""
    return demand_forecast(load_table(spark, tables_dir, "yellow_trips"), dt.date(2023, 3, 25))


# ---- expected results as SQL (DuckDB dialect) ----------------------------------------------

TAXI_TRIP_CLEANING_SQL = """
WITH t AS (SELECT *, count(*) AS copies FROM yellow_trips GROUP BY ALL),
     z AS (SELECT DISTINCT CAST(trim(location_id) AS BIGINT) AS k FROM taxi_zones WHERE regexp_full_match(trim(location_id), '[0-9]+'))
SELECT *, CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
               WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'reversed_time'
               WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'no_distance'
               WHEN pulocationid IS NULL OR dolocationid IS NULL
                 OR pulocationid NOT IN (SELECT k FROM z) OR dolocationid NOT IN (SELECT k FROM z) THEN 'unknown_zone' END AS problem
FROM t
"""

TAXI_DEMAND_FORECAST_SQL = """
WITH h AS (SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour, count(*) AS n FROM yellow_trips GROUP BY 1, 2),
     g AS (SELECT DISTINCT pulocationid, TIMESTAMP '2023-03-25' + INTERVAL 1 HOUR * i AS hour_start FROM yellow_trips, range(168) r(i))
SELECT g.pulocationid, hour_start,
       coalesce(sum(n) FILTER (hour < hour_start), 0) / 3.0 AS forecast,
       CAST(coalesce(sum(n) FILTER (hour = hour_start), 0) AS BIGINT) AS actual
FROM g LEFT JOIN h ON g.pulocationid IS NOT DISTINCT FROM h.pulocationid
     AND hour IN (hour_start, hour_start - INTERVAL 7 DAY, hour_start - INTERVAL 14 DAY, hour_start - INTERVAL 21 DAY)
GROUP BY 1, 2
"""
