"""Topic sources.

Every topic operator works on the record envelope that Spark's Kafka source
returns: ``key binary, value binary, topic string, partition int,
offset bigint, timestamp timestamp``. A folder of Parquet files with these
columns stands in for a broker (in batch and in streams); a live broker is
read through the Kafka connector when it is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.session import file_system

ENVELOPE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All records of an envelope folder (or file), with their partition and offset."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_topic_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records of an envelope folder as a stream; new files are new records.

    ``file_glob`` picks the files of one topic when a folder holds several. It may also name
    folders: a topic of many files then has one of its own.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if file_glob:
        fs, named = file_system(spark, f"{folder.rstrip('/')}/{file_glob}")
        if any(found.isDirectory() for found in fs.globStatus(named) or []):
            folder = named.toString()
        else:
            reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    stream: bool = False,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Records of a live topic (needs the spark-sql-kafka connector on the classpath).

    A batch read is bounded by ``starting_offsets`` and ``ending_offsets``
    (JSON per partition, or ``earliest``/``latest``); a stream starts at
    ``starting_offsets`` and follows the topic, taking at most
    ``max_offsets_per_trigger`` records per micro-batch when given.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if not stream:
        reader = reader.option("endingOffsets", ending_offsets)
    elif max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()
