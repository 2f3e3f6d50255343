"""Jobs over the given tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import (
    byte_pairs, fill_in_middle, fingerprints, language_model, languages, line_labels, minhash, mixing, private_data, quality, simhash,
    spellings, url_filter,
)
from lakemart.llm.text import checksum_is
from lakemart.session import load_table, work_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_file() -> str:
    """The multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_pairs.round_trip(docs, rank_file())
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(load_table(spark, tables_dir, "documents"), shingle=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line statistics of every document and whether it is kept."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = line_labels.fit(docs, load_table(spark, tables_dir, "labels"))
    return line_labels.judge(docs, model).drop("text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the counts."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    docs = docs.withColumn("held_out", checksum_is("doc_id", 4, 2))
    model = languages.fit(docs.where("not held_out"))
    return languages.identify(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out of the fit."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = load_table(spark, tables_dir, "labels").where(~checksum_is("doc_id", 3, 1))
    scored = quality.score(docs, quality.fit(docs, labels))
    held = checksum_is("doc_id", 3, 1).alias("held_out")
    return scored.select("doc_id", held, "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mixed = mixing.mix(load_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page is allowed or blocked by its URL."""
    model = url_filter.fit(url_filter.labelled_urls(spark))
    judged = url_filter.judge(load_table(spark, tables_dir, "pages").select("page_id", "url"), model)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    found = private_data.find(load_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def number(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    digest = F.sha2(private_data.written("base_spans"), 256).alias("base_sha256")
    return found.select("doc_id", *map(number, private_data.KINDS), digest, private_data.written("spans").alias("spans"))


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by word counts and by the recurrent model; a seventh is held out."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = checksum_is("doc_id", 7, 2)
    path = work_dir(spark, "word-counts")
    language_model.count_words(docs.where(~held_out)).write.parquet(path)
    counts = spark.read.parquet(path)
    vocabulary, model = language_model.fit(docs.where(~held_out), counts)
    scored = language_model.score(docs, counts, vocabulary, model)
    total = F.lit(vocabulary.total).cast("bigint").alias("train_tokens")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", total, "base_score", "score")


def fingerprints_under_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, whose second half comes from the next document."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = fingerprints.packed_fingerprints(docs.withColumn("n_chars", F.length("text").cast("bigint"))).drop("text")
    docs = fingerprints.with_next(docs, ["packed", "fingerprint"])
    edited = fingerprints.half_replaced("packed", "next_packed")
    docs = docs.select("doc_id", "n_chars", "fingerprint", "next_fingerprint", edited.alias("edited"))
    docs = fingerprints.fingerprints(docs, "edited", "edited_fingerprint")

    def written(name: str) -> Column:
        return F.lower(F.array_join(F.transform(name, lambda x: F.lpad(F.hex(x), 16, "0")), "")).alias(name)

    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written("fingerprint"), written("edited_fingerprint"),
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        fingerprints.bands(F.col("fingerprint")).alias("bands"),
    )


def texts_with_missing_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill in its middle, with digests of the output and of the text restored from it."""
    made = fill_in_middle.rearrange(load_table(spark, tables_dir, "documents").select("doc_id", "text"))
    made = made.select("doc_id", "rearranged.*")
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def documents_sharing_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs, and the one of each group that stays."""
    found = minhash.near_duplicates(load_table(spark, tables_dir, "documents"), shingle=2, alike=80)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words of all documents, some of them damaged on purpose, with their common forms."""
    return spellings.variants(spellings.count_words(load_table(spark, tables_dir, "documents"), damage=199))
