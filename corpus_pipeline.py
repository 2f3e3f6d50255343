"""Training corpus from raw documents: filter, deduplicate, redact, mix and encode.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before kept.
:func:`run` stores each result and hands on what it reads back, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import byte_pairs, line_labels, mixing, private_data, simhash
from lakemart.llm.queries import rank_file
from lakemart.session import load_table, work_dir


def beside(docs: DataFrame, *names: Column | str) -> DataFrame:
    """The named columns, and all given ones in a struct ``given``, where no helper column can clash with them."""
    return docs.select(*names, F.struct(*docs.columns).alias("given"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate lines."""
    model = line_labels.fit(docs, load_table(spark, tables_dir, "labels"))
    return line_labels.judge(beside(docs, "text"), model).where("kept").select("given.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Rows are told apart by a stored number, since ids may be null or stand for several texts.
    A null id comes last.
    """
    path = work_dir(spark, "numbered")
    beside(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).select("row", "given.doc_id", "given.text", "given")
    groups = simhash.near_duplicates(stored, shingle=3, radius=3, key="row").select(F.col("row").alias("member"), "component_id")
    named = groups.join(stored.select("row", "doc_id"), F.col("member") == F.col("row"))
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    return stored.join(first.select(F.col("first.row").alias("first_row")), F.col("row") == F.col("first_row")).select("given.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind of personal data, as in ``<email>``, in its place."""
    return private_data.redact(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take every document as often as the target weights of the sources ask for, up to twice.

    Documents are drawn by a digest of id, source and text, which is never null and the same in reruns.
    """
    digest = F.sha2(F.to_json(F.struct("doc_id", "source", F.sha2("text", 256).alias("text"))), 256)
    keyed = beside(docs, digest.alias("digest"), "source", "text")
    taken = mixing.mix(keyed, key="digest").where("copies > 0").select(F.col("digest").alias("taken_digest"), "copies").dropDuplicates(["taken_digest"])
    found = keyed.join(taken, F.col("digest") == F.col("taken_digest"))
    return found.select("given", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("given.*")


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text (packed unsigned 32-bit integers), and whether they decode to it."""
    coded = byte_pairs.round_trip(docs, rank_file())
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids", same.alias("decodes"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("byte pairs", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    path = work_dir(spark, "corpus")
    docs = load_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
