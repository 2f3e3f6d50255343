"""What the text operators share: words, memory-bounded batches of texts, held-out rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Bytes of text that a task turns into Python objects at a time (one text at least).
PART_BYTES = 4_000_000


def words(text: str | None) -> list[bytes]:
    """Maximal runs of other characters than space and the controls 9 to 13, as UTF-8."""
    return (text or "").encode().split()


def lower_words(text: str | None) -> list[bytes]:
    """The words with A to Z in lower case; other letters stay as they are."""
    return (text or "").encode().lower().split()


def parts(batches: Iterator[pa.Array], limit: int = PART_BYTES) -> Iterator[list[str | None]]:
    """The rows of Arrow text columns, in lists of about ``limit`` bytes, in order."""
    for array in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(array), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(array):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield array.slice(start, stop - start).to_pylist()
            start = stop


def text_udf(make: Callable[[], Callable[[list[str | None]], pa.Array]], return_type: str, limit: int = PART_BYTES):
    """A column function over whole texts.

    ``make`` runs once per task (load a model, open a cache) and returns the function that
    maps a list of texts, some of them None, to an Arrow array of the same length. A list has
    about ``limit`` bytes.
    """

    @arrow_udf(return_type)
    def over(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = make()
        for texts in parts(batches, limit):
            yield apply(texts)

    return over


def with_members(docs: DataFrame, found: Column, names: list[str]) -> DataFrame:
    """The given columns and the members of a struct; given columns of the members' names are replaced."""
    given = F.struct(*[c for c in docs.columns if c.lower() not in names])
    return docs.select(given.alias("given"), found.alias("found")).select("given.*", *[f"found.{name}" for name in names])


def checksum_is(key: str, modulus: int, remainder: int) -> Column:
    """Whether crc32 of the key's text leaves ``remainder``: a split that never changes."""
    return F.crc32(F.col(key).cast("string")) % modulus == remainder


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, chars: int, key: str = "doc_id", text: str = "text") -> tuple[list[str], np.ndarray]:
    """At most ``rows`` whole texts of at most ``chars`` characters, with their 0/1 label, to fit a model on.

    The rows are those with the smallest hashes of their keys, half of each label where there
    are enough. They are picked from ``labels`` alone, so the documents are only scanned.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("picked"), F.col(label).cast("int").alias("label"))
    by_hash = [F.xxhash64("picked"), "picked"]
    picked = known.where("label = 0").orderBy(*by_hash).limit(rows // 2).union(known.where("label = 1").orderBy(*by_hash).limit(rows // 2))
    found = docs.select(key, text).join(F.broadcast(picked), F.col(key) == F.col("picked")).where(F.length(text) <= chars)
    sample = found.orderBy(*by_hash).select(F.col(text).alias("text"), "label").collect()
    return [r.text for r in sample], np.array([r.label for r in sample], np.int64)
