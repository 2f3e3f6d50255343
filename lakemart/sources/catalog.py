"""External tables in the session catalog: declared schemas over existing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _options(options: dict[str, str] | None) -> str:
    if not options:
        return ""
    body = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
    return f"OPTIONS ({body})"


def register_table(
    spark: SparkSession,
    name: str,
    schema_ddl: str,
    fmt: str,
    location: str,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Declare table ``name`` with ``schema_ddl`` over the files at ``location``.

    The declared schema is applied on read (no inference). The table is
    external: dropping it keeps the files. An earlier declaration of the same
    name is replaced, unless that table is managed: dropping it would delete
    its data, so that is an error.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; dropping it would delete its data")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING {fmt} {_options(options)} LOCATION '{location}'")
    return spark.table(name)


def convert_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Replace the contents of table ``target`` with all rows of ``source`` (same columns)."""
    spark.sql(f"INSERT OVERWRITE TABLE {target} SELECT * FROM {source}")
    return spark.table(target)
