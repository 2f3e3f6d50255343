"""Book list CSV files: header-mapped ingest, JSON messages, and the publish-then-tail job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans.events import partition_tail
from lakemart.sinks.topics import json_messages, write_topic
from lakemart.sources.files import read_csv_mapped
from lakemart.sources.topics import read_topic

# Header names of the book files and the text fields they map to, in output order.
BOOK_COLUMNS = {
    "Name": "name",
    "Author": "author",
    "User Rating": "user_rating",
    "Reviews": "reviews",
    "Price": "price",
    "Year": "year",
    "Genre": "genre",
}

# Member names of a book message, in order, and the ingested field each holds.
BOOK_MESSAGE_FIELDS = [
    ("name", "name"),
    ("author", "author"),
    ("userRating", "user_rating"),
    ("reviews", "reviews"),
    ("price", "price"),
    ("year", "year"),
    ("genre", "genre"),
]


def ingest_books(spark: SparkSession, path: str) -> DataFrame:
    """Book rows from CSV files whose headers may order the columns differently; all values stay text."""
    return read_csv_mapped(spark, path, BOOK_COLUMNS)


def book_messages(books: DataFrame) -> DataFrame:
    """One message per book whose key and value are the same compact JSON text."""
    return json_messages(books, BOOK_MESSAGE_FIELDS)


def publish_books(spark: SparkSession, books_path: str, topic_path: str, topic: str = "books",
                  partitions: int = 3) -> DataFrame:
    """Publish one message per book of ``books_path`` to a topic folder (partition chosen by the key)
    and return the published messages read back as text."""
    write_topic(book_messages(ingest_books(spark, books_path)), topic_path, topic, partitions=partitions)
    published = read_topic(spark, topic_path)
    return published.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def publish_and_tail(spark: SparkSession, books_path: str, topic_path: str, topic: str = "books",
                     partitions: int = 3, n: int = 5) -> DataFrame:
    """Publish the books of ``books_path`` to a topic folder, then return (and print) the last ``n``
    records of each partition, newest first."""
    write_topic(book_messages(ingest_books(spark, books_path)), topic_path, topic, partitions=partitions)
    tail = partition_tail(read_topic(spark, topic_path), n)
    for record in tail.toLocalIterator():
        print(*record, sep="\t")
    return tail
