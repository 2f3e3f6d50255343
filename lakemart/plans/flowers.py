"""Flower species classifier: feature feed decoding, training, batch scoring and feature lines.

The model is a one-tree pipeline (gini impurity, depth at most 5, at most 32
bins per feature) over four measurements. Training data is split by a hash
of each row's id, so the split is reproducible and needs no shuffle.
Scoring is a stateless per-row transformation, identical in batch and in
streams, and only valid records are scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions import decimal_text, label_name
from lakemart.session import load_table, work_dir
from lakemart.sources.topics import read_topic

FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
# A field counts as a number when it is a plain decimal: optional sign, digits, optional fraction.
DECIMAL_FIELD = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def decode_feature_lines(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse comma-separated feature lines into four doubles plus ``valid``.

    The first four fields are the features; a missing, empty or non-numeric
    field gives NULL, and later fields are ignored. ``valid`` is true when
    all four are present. Columns named in ``keep`` are carried along.
    """
    fields = F.split(F.coalesce(F.col("value").cast("string"), F.lit("")), ",", -1)
    cols = []
    for i, name in enumerate(FEATURES):
        f = F.get(fields, i)
        cols.append(F.when(f.rlike(DECIMAL_FIELD), f.cast("double")).alias(name))
    decoded = log.select("partition", "offset", *keep, *cols)
    valid = F.lit(True)
    for name in FEATURES:
        valid = valid & F.col(name).isNotNull()
    return decoded.withColumn("valid", valid)


def split_by_key(
    df: DataFrame, key: str | None, test_share: float = 0.3, buckets: int = 10_000, seed: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Reproducible train/test split: a row is a test row when the hash of ``key`` falls in the first
    ``test_share`` of the buckets. Without a key, a seeded random split is used instead (reproducible
    only while the input's partitioning stays the same)."""
    if key is None:
        train, test = df.randomSplit([1.0 - test_share, test_share], seed=seed)
        return train, test
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    cut = int(round(test_share * buckets))
    return df.where(bucket >= cut), df.where(bucket < cut)


def classifier_pipeline(max_depth: int = 5, max_bins: int = 32, impurity: str = "gini", seed: int = 7) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    tree = DecisionTreeClassifier(
        labelCol="label", featuresCol="features", maxDepth=max_depth, maxBins=max_bins, impurity=impurity, seed=seed
    )
    return Pipeline(stages=[assembler, tree])


def accuracy(model: PipelineModel, test: DataFrame) -> float:
    """Share of rows whose predicted class equals ``label``."""
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
    return float(evaluator.evaluate(model.transform(test)))


@dataclass
class TrainingReport:
    train_rows: int
    test_rows: int
    accuracy: float


def train_and_save(spark: SparkSession, train_table: DataFrame, model_path: str, key: str = "sample_id") -> TrainingReport:
    """Split, fit the classifier, measure held-out accuracy, and save the model (overwriting)."""
    train, test = split_by_key(train_table, key)
    train = train.select(*FEATURES, "label").cache()
    model = classifier_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    sizes = train.select(F.lit(True).alias("_train")).unionByName(test.select(F.lit(False).alias("_train")))
    counts = sizes.agg(F.count_if("_train").alias("train"), F.count_if(~F.col("_train")).alias("test")).first()
    report = TrainingReport(counts["train"], counts["test"], accuracy(model, test))
    train.unpersist()
    return report


def select_depth(
    spark: SparkSession, train_table: DataFrame, model_path: str, depths: Sequence[int] = (1, 3, 5), folds: int = 5, key: str = "sample_id"
) -> DataFrame:
    """Choose the depth of the tree by cross-validation on the training rows, and save the best model (overwriting).

    Folds come from a hash of ``key``, so a rerun gives the same. Of equally good depths the
    smallest is chosen. Returns a row per depth: its accuracy over the folds, whether it was
    chosen, and then the accuracy on the test rows of the model fitted on all training rows.
    """
    depths = sorted(depths)
    train, test = split_by_key(train_table, key)
    train = train.select(*FEATURES, "label", F.pmod(F.xxhash64(key, F.lit("fold")), F.lit(folds)).cast("int").alias("fold")).cache()
    pipeline = classifier_pipeline()
    grid = ParamGridBuilder().addGrid(pipeline.getStages()[-1].maxDepth, depths).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
    validator = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds, foldCol="fold", parallelism=len(depths))
    found = validator.fit(train)
    train.unpersist()
    found.bestModel.write().overwrite().save(model_path)
    best = found.bestModel.stages[-1].getMaxDepth()
    tested = accuracy(found.bestModel, test)
    rows = [(depth, float(mean), depth == best, tested if depth == best else None) for depth, mean in zip(depths, found.avgMetrics)]
    return spark.createDataFrame(rows, "max_depth int, cv_accuracy double, chosen boolean, test_accuracy double")


def feature_drift(train: DataFrame, feed: DataFrame) -> DataFrame:
    """Rows and mean of each feature on both sides, and the largest difference of their cumulative shares.

    Values are counted first, so only one row for each distinct measurement is put in order. A side without
    values has a count of 0, and its mean and the drift are NULL.
    """

    def values(rows: DataFrame, side: str) -> DataFrame:
        pairs = F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("value")) for name in FEATURES]))
        return rows.select(pairs).where("value is not null").select("*", F.lit(side).alias("side"))

    both = values(train, "train").union(values(feed, "feed"))
    counted = both.groupBy("feature", "value").agg(*[F.count_if(F.col("side") == side).alias(side) for side in ("train", "feed")])
    every, so_far = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("value")
    share = {side: F.try_divide(F.sum(side).over(so_far), F.sum(side).over(every)) for side in ("train", "feed")}
    apart = counted.withColumn("apart", F.abs(share["train"] - share["feed"]))
    mean = {side: F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)) for side in ("train", "feed")}
    found = apart.groupBy("feature").agg(
        F.sum("train").alias("train_rows"), F.sum("feed").alias("feed_rows"),
        mean["train"].alias("train_mean"), mean["feed"].alias("feed_mean"), F.max("apart").alias("drift"),
    )
    names = train.sparkSession.createDataFrame([(name,) for name in FEATURES], "feature string")
    return names.join(found, "feature", "left").fillna(0, ["train_rows", "feed_rows"])


def predict(model: PipelineModel, decoded: DataFrame) -> DataFrame:
    """Class index and species name of every valid decoded record."""
    scored = model.transform(decoded.where("valid"))
    return scored.select("partition", "offset", *FEATURES, "prediction", label_name("prediction").alias("species"))


def scored_messages(scored: DataFrame) -> DataFrame:
    """Output messages: key is the species, value the four features and the species joined by commas.

    Each keeps the position of the record it was made from.
    """
    value = F.concat_ws(",", *[decimal_text(c) for c in FEATURES], F.col("species"))
    return scored.select(F.col("species").alias("key"), value.alias("value"), "partition", "offset")


def feature_line(cols: list[str] = FEATURES) -> Column:
    return F.concat_ws(",", *[decimal_text(c) for c in cols])


def read_libsvm(spark: SparkSession, path: str, num_features: int = 4) -> DataFrame:
    """LIBSVM text as ``label`` and a dense ``features`` array (indices from 1; missing ones are 0.0)."""
    raw = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return raw.select("label", vector_to_array("features").alias("features"))


# ---- jobs over a folder of tables ---------------------------------------------------------


def flower_model_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_depth(spark, load_table(spark, tables_dir, "flower_train"), work_dir(spark, "selected-flower-model"))


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, f"{tables_dir.rstrip('/')}/flower_feed.parquet")


def trained_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> tuple[PipelineModel, TrainingReport]:
    """Train on ``flower_train``, save, and load the saved model back."""
    path = model_path or work_dir(spark, "flower-model")
    report = train_and_save(spark, load_table(spark, tables_dir, "flower_train"), path)
    return PipelineModel.load(path), report


def flower_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report = trained_model(spark, tables_dir)
    return spark.createDataFrame(
        [(report.train_rows, report.test_rows, report.accuracy)], "train_rows bigint, test_rows bigint, accuracy double"
    )


def flower_feed_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_feature_lines(_feed(spark, tables_dir))


def unscorable(log: DataFrame) -> DataFrame:
    """Feed records that cannot be scored, with the raw line and the first field that failed."""
    lines = log.withColumn("_line", F.col("value").cast("string"))
    decoded = decode_feature_lines(lines, keep=("_line",)).where(~F.col("valid"))
    reason = F.when(F.coalesce(F.col("_line"), F.lit("")) == "", F.lit("empty"))
    for name in FEATURES:
        reason = reason.when(F.col(name).isNull(), F.lit(f"bad_{name}"))
    return decoded.select("partition", "offset", F.col("_line").alias("value"), reason.alias("reason"))


def flower_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unscorable(_feed(spark, tables_dir))


def flower_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = trained_model(spark, tables_dir)
    scored = predict(model, decode_feature_lines(_feed(spark, tables_dir)))
    return scored.select("partition", "offset", "prediction", "species")


def flower_feature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "flower_train").select(feature_line().alias("line"))


# ---- expected results as SQL (DuckDB dialect) ----------------------------------------------

_FIELD_SQL = "CASE WHEN regexp_full_match(coalesce(string_split(coalesce(decode(value), ''), ',')[{i}], ''), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(string_split(decode(value), ',')[{i}] AS DOUBLE) END"

FLOWER_FEED_DECODE_SQL = (
    "WITH d AS (SELECT partition, \"offset\", "
    + ", ".join(_FIELD_SQL.format(i=i + 1) + f" AS {n}" for i, n in enumerate(FEATURES))
    + " FROM flower_feed) SELECT *, (sepal_length IS NOT NULL AND sepal_width IS NOT NULL"
    " AND petal_length IS NOT NULL AND petal_width IS NOT NULL) AS valid FROM d"
)

FLOWER_FEATURE_LINES_SQL = """
SELECT CAST(sepal_length AS VARCHAR) || ',' || CAST(sepal_width AS VARCHAR) || ',' ||
       CAST(petal_length AS VARCHAR) || ',' || CAST(petal_width AS VARCHAR) AS line
FROM flower_train
"""

FLOWER_LIBSVM_SCAN_SQL = """
SELECT label, [sepal_length, sepal_width, petal_length, petal_width] AS features FROM flower_train
"""

FLOWER_FEED_QUARANTINE_SQL = f"""
WITH d AS ({FLOWER_FEED_DECODE_SQL})
SELECT d.partition, d."offset", decode(f.value) AS value,
       CASE WHEN coalesce(decode(f.value), '') = '' THEN 'empty'
            WHEN d.sepal_length IS NULL THEN 'bad_sepal_length'
            WHEN d.sepal_width IS NULL THEN 'bad_sepal_width'
            WHEN d.petal_length IS NULL THEN 'bad_petal_length'
            ELSE 'bad_petal_width' END AS reason
FROM d JOIN flower_feed f ON d.partition = f.partition AND d."offset" = f."offset"
WHERE NOT d.valid
"""


def flower_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the values of the live feed are from those that the model learned from."""
    feed = decode_feature_lines(read_topic(spark, f"{tables_dir.rstrip('/')}/flower_feed.parquet")).where("valid")
    return feature_drift(load_table(spark, tables_dir, "flower_train"), feed)


FLOWER_FEATURE_DRIFT_SQL = f"""
WITH feed AS (SELECT sepal_length, sepal_width, petal_length, petal_width FROM ({FLOWER_FEED_DECODE_SQL}) WHERE valid),
     v AS (UNPIVOT (SELECT 'train' AS side, sepal_length, sepal_width, petal_length, petal_width FROM flower_train
                    UNION ALL SELECT 'feed', * FROM feed) ON sepal_length, sepal_width, petal_length, petal_width INTO NAME feature VALUE x),
     s AS (SELECT a.feature, a.x, count(*) FILTER (b.side = 'train' AND b.x <= a.x) / count(*) FILTER (b.side = 'train') AS t,
                  count(*) FILTER (b.side = 'feed' AND b.x <= a.x) / count(*) FILTER (b.side = 'feed') AS f
           FROM (SELECT DISTINCT feature, x FROM v) a JOIN v b ON a.feature = b.feature GROUP BY 1, 2)
SELECT feature, count(*) FILTER (side = 'train') AS train_rows, count(*) FILTER (side = 'feed') AS feed_rows,
       avg(x) FILTER (side = 'train') AS train_mean, avg(x) FILTER (side = 'feed') AS feed_mean,
       (SELECT max(abs(t - f)) FROM s WHERE s.feature = v.feature) AS drift
FROM v GROUP BY feature
"""
