"""Largest countries per region, from nested country documents.

A country row is ``name`` (the official name), ``capital`` (the first listed
capital, or '' when there is none) and ``area`` cut toward zero to a whole
number before ranking. Ranking is by area, largest first with unknown areas
last, ties by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions import equals_ignore_case, first_or_default
from lakemart.operators.topk import top_k
from lakemart.operators.windows import top_n_per_group
from lakemart.session import load_table
from lakemart.sinks.files import write_json_array
from lakemart.sources.documents import read_json_documents

# The part of a country document the reports read; other members are ignored.
COUNTRY_SCHEMA = (
    "name struct<common: string, official: string, native: string>, region string, "
    "capital array<string>, area double"
)

RANKED_SCHEMA = "array<struct<name: string, capital: string, area: bigint>>"


def country_rows(docs: DataFrame) -> DataFrame:
    return docs.select(
        "region",
        F.col("name.official").alias("name"),
        first_or_default("capital").alias("capital"),
        F.col("area").cast("bigint").alias("area"),
    )


def _size_order() -> list[Column]:
    return [F.col("area").desc_nulls_last(), F.col("name").asc()]


def region_top(docs: DataFrame, region: str = "Africa", k: int = 10) -> DataFrame:
    """The ``k`` largest countries whose region equals ``region`` ignoring case, ranked."""
    rows = country_rows(docs).where(equals_ignore_case("region", region))
    ranked = top_k(rows, _size_order(), k, rank="rank")
    return ranked.select(F.col("rank").cast("int"), "name", "capital", "area").orderBy("rank")


def top_per_region(docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest countries of every region (region compared in lower case, not trimmed)."""
    rows = country_rows(docs).where(F.col("region").isNotNull()).withColumn("region_key", F.lower("region"))
    ranked = top_n_per_group(rows, ["region_key"], _size_order(), k, rank="rank")
    return ranked.select("region_key", F.col("rank").cast("int"), "name", "capital", "area").orderBy(
        "region_key", "rank"
    )


def read_ranked_array(spark: SparkSession, path: str) -> DataFrame:
    """Read back a ranked JSON array file: one row per element, rank from its position."""
    text = spark.read.text(path, wholetext=True)
    items = text.select(F.posexplode(F.from_json("value", RANKED_SCHEMA)).alias("pos", "doc"))
    return items.select((F.col("pos") + 1).cast("int").alias("rank"), "doc.name", "doc.capital", "doc.area")


def region_top_export(
    spark: SparkSession, documents_path: str, out_path: str, region: str = "Africa", k: int = 10
) -> DataFrame:
    """Read country documents, write the region's top ``k`` as one indented JSON array of
    {name, capital, area} in rank order, and return the written array read back."""
    docs = read_json_documents(spark, documents_path, COUNTRY_SCHEMA)
    write_json_array(region_top(docs, region, k), out_path, "rank", ["name", "capital", "area"])
    return read_ranked_array(spark, out_path)


def top_countries_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_per_region(load_table(spark, tables_dir, "country_docs"))


# ---- expected results as SQL (DuckDB dialect) ----------------------------------------------

_ROWS_SQL = """
SELECT region, name['official'] AS name, coalesce(capital[1], '') AS capital,
       CAST(trunc(area) AS BIGINT) AS area FROM country_docs"""

TOP_COUNTRIES_PER_REGION_SQL = f"""
WITH c AS ({_ROWS_SQL}), r AS (
  SELECT lower(region) AS region_key,
         CAST(row_number() OVER (PARTITION BY lower(region) ORDER BY area DESC NULLS LAST, name) AS INTEGER) AS rank,
         name, capital, area
  FROM c WHERE region IS NOT NULL)
SELECT * FROM r WHERE rank <= 10 ORDER BY region_key, rank
"""

REGION_TOP_COUNTRIES_SQL = f"""
WITH c AS ({_ROWS_SQL}), r AS (
  SELECT CAST(row_number() OVER (ORDER BY area DESC NULLS LAST, name) AS INTEGER) AS rank, name, capital, area
  FROM c WHERE lower(region) = 'africa')
SELECT * FROM r WHERE rank <= 10 ORDER BY rank
"""
