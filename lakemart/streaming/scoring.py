"""Streaming model scoring: feature lines in, species messages out."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.plans.flowers import decode_feature_lines, predict, scored_messages, trained_model, unscorable
from lakemart.session import path_exists, work_dir
from lakemart.sinks.topics import write_topic, write_topic_stream
from lakemart.sources.topics import read_topic, read_topic_stream
from lakemart.streaming.progress import stream_id

FEED_FILE = "flower_feed.parquet"
ONCE = {"availableNow": True}


def start_scoring(
    log_stream: DataFrame,
    model_path: str,
    output_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Load the saved model and start scoring a feature stream.

    Valid records become ``(species, 'f1,f2,f3,f4,species')`` messages appended
    exactly once to ``output_path``; records that cannot be scored go to
    ``quarantine_path`` (raw line and reason) instead of failing the stream. Each output has its
    own checkpoint under ``checkpoint``, so a restart neither repeats nor
    loses messages.
    """
    model = PipelineModel.load(model_path)
    decoded = decode_feature_lines(log_stream)
    messages = scored_messages(predict(model, decoded))
    scores = write_topic_stream(messages, output_path, f"{checkpoint}/scores", topic="output", trigger=trigger)
    rejects = (
        unscorable(log_stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(**(trigger or ONCE))
        .start(quarantine_path)
    )
    return scores, rejects


def start_predictions(
    log_stream: DataFrame,
    model_path: str,
    topic_path: str,
    checkpoint: str,
    topic: str = "prediction",
    partitions: int = 4,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Score a feature stream with a model saved earlier, into a topic whose offsets have no gaps.

    Each micro-batch is numbered after what the topic holds and stored exactly once, also when
    it is replayed after a stop. Records that cannot be scored are left out.
    """
    if not path_exists(log_stream.sparkSession, model_path):
        raise FileNotFoundError(f"there is no saved model at {model_path}")
    model = PipelineModel.load(model_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        messages = scored_messages(predict(model, decode_feature_lines(batch))).select("key", "value")
        write_topic(messages, topic_path, topic, partitions, (stream_id(batch.sparkSession, checkpoint), batch_id))

    writer = log_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or ONCE)).start()


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return read_topic(spark, path).select(F.col("key").cast("string"), F.col("value").cast("string"))


def train_and_score(spark: SparkSession, tables_dir: str, train: bool = True, model_path: str | None = None) -> DataFrame:
    """The whole scoring job: train and save the model when asked (printing its held-out accuracy),
    then always score the feature stream with the saved model; returns the published messages.

    Without training, ``model_path`` names a model saved earlier.
    """
    if not (train or model_path):
        raise ValueError("scoring without training needs the path of a saved model")
    root = work_dir(spark, "flower-scoring")
    path = model_path or f"{root}/model"
    if train:
        _, report = trained_model(spark, tables_dir, path)
        print(f"held-out accuracy: {report.accuracy:.4f} ({report.test_rows} test rows)")
    scores, rejects = start_scoring(
        read_topic_stream(spark, tables_dir, FEED_FILE),
        path,
        f"{root}/output",
        f"{root}/quarantine",
        f"{root}/checkpoints",
        trigger=ONCE,
    )
    scores.awaitTermination()
    rejects.awaitTermination()
    return read_messages(spark, f"{root}/output")


def flower_stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    model_path = work_dir(spark, "flower-model")
    trained_model(spark, tables_dir, model_path)
    return train_and_score(spark, tables_dir, train=False, model_path=model_path)


def flower_train_and_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_and_score(spark, tables_dir, train=True)


def prediction_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the feed into the topic ``prediction`` with a saved model, and read the topic as its consumers do."""
    root = work_dir(spark, "prediction-topic")
    trained_model(spark, tables_dir, f"{root}/model")
    feed = read_topic_stream(spark, tables_dir, FEED_FILE)
    start_predictions(feed, f"{root}/model", f"{root}/topic", f"{root}/checkpoint").awaitTermination()
    sent = read_topic(spark, f"{root}/topic")
    text = [F.col(name).cast("string").alias(name) for name in ("key", "value")]
    return sent.select("topic", "partition", "offset", *text, "timestamp")
