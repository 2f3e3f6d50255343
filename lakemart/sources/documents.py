"""Nested JSON documents: a file holding one JSON array of objects, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json_documents(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """One row per element of each file's top-level array; fields not in ``schema`` are ignored.

    Files are parsed in parallel, one task per file.
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)
