"""Text and binary column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(x: str | Column) -> Column:
    """Shortest decimal text of a double with at least one fractional digit (5 gives '5.0').

    Spark renders very large and very small doubles in scientific notation
    ('1.0E7'); those are written out as plain decimals ('10000000.0') when
    the plain form reads back to the same double, else kept as they are.
    """
    d = _col(x).cast("double")
    text = d.cast("string")
    plain = F.regexp_replace(F.regexp_replace(d.try_cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(text.contains("E") & (plain.try_cast("double") == d), plain).otherwise(text)


def first_or_default(arr: str | Column, default: str = "") -> Column:
    """First element of an array, or ``default`` when the array is NULL or empty."""
    return F.coalesce(F.get(_col(arr), 0), F.lit(default))


def equals_ignore_case(c: str | Column, value: str) -> Column:
    """``c`` equals ``value`` ignoring letter case only (spaces still count)."""
    return F.lower(_col(c)) == F.lower(F.lit(value))


def blank_to_null(c: str | Column) -> Column:
    """Empty strings become NULL."""
    return F.nullif(_col(c), F.lit(""))


def long_to_bytes(c: str | Column) -> Column:
    """A 64-bit integer as 8 bytes, big-endian two's complement (NULL stays NULL)."""
    return F.unhex(F.lpad(F.hex(_col(c).cast("bigint")), 16, "0"))
