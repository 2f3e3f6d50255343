"""An estimator of city taxi fares from distance and duration."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans.flowers import split_by_key
from lakemart.session import load_table, work_dir


def train_fares(trips: DataFrame, model_path: str) -> DataFrame:
    """Fit fares on trip miles and seconds, save the model (overwriting), and report its error on unseen trips.

    Trips that share a ``unique_key`` are one trip, and its key alone decides on which side it
    is. ``baseline_error`` is that of the mean fare of the training trips.
    """
    known = trips.where("trip_miles is not null and trip_seconds is not null and fare is not null")
    known = known.select("unique_key", "fare", "trip_miles", "trip_seconds").dropDuplicates(["unique_key"])
    train, test = split_by_key(known, "unique_key")
    inputs = VectorAssembler(inputCols=["trip_miles", "trip_seconds"], outputCol="features")
    model = Pipeline(stages=[inputs, LinearRegression(labelCol="fare", predictionCol="estimate")]).fit(train)
    model.write().overwrite().save(model_path)
    seen = train.agg(F.count(F.lit(1)).alias("rows"), F.avg("fare").alias("mean_fare")).first()
    tested = model.transform(test).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("estimate") - F.col("fare"))).alias("mean_error"),
        F.avg(F.abs(F.lit(seen.mean_fare) - F.col("fare"))).alias("baseline_error"),
    )
    return tested.select(F.lit(seen.rows).cast("bigint").alias("train_rows"), "*")


def cab_fare_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_fares(load_table(spark, tables_dir, "cab_trips"), work_dir(spark, "fare-model"))
