"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Two fingerprints of 64 bits that differ in at most r bits are equal in one of r + 1 bands.
So every distinct fingerprint goes into r + 1 buckets, and only fingerprints of a bucket are
compared, many at a time (:mod:`lakemart.llm.bit_slices`). Copies count once, since buckets
hold distinct fingerprints. A bucket of more than BUCKET_ROWS fingerprints is dealt into
parts, and every two parts meet in a task of their own, so no link is lost and no task grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakemart.llm.bit_slices import linked_rows
from lakemart.llm.components import connected_components
from lakemart.llm.text import lower_words, text_udf
from lakemart.session import work_dir

SEED = 42
#: Distinct fingerprints of a bucket that one task compares with each other.
BUCKET_ROWS = 20_000
#: Shingles counted at a time, so that a very long text needs no more memory than others.
STEP = 1 << 15


def simhash(words: list[bytes], shingle: int) -> int:
    """Fingerprint of a word sequence: bit by bit the majority of its shingles' hashes; 0 without words."""
    if not words:
        return 0
    counts, total = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, total, STEP):
        part = words[start : start + STEP + shingle - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(part) >= shingle else [b" ".join(part)]
        hashes = np.fromiter(map(xxh64_intdigest, joined, repeat(SEED)), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """Add the 64-bit fingerprint of every whole text, as a bigint. Null counts as an empty text."""

    def make():
        return lambda texts: pa.array([simhash(lower_words(x), shingle) for x in texts], pa.int64())

    return docs.withColumn(to, text_udf(make, "bigint")(F.col(text)))


def _links(radius: int):
    """Task function: rows sorted by bucket to links between each fingerprint and the first of its component there."""

    def linked(rows: pa.Table) -> pa.RecordBatch:
        bucket, bits = rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy()
        first = linked_rows(bucket, np.ascontiguousarray(bits).view(np.uint8).reshape(-1, 8), radius)
        moved = np.flatnonzero(first != np.arange(len(first)))
        ids = rows["id"].to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[first[moved]])], ["a", "b"])

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            if len(rows) < BUCKET_ROWS:
                continue
            buckets = rows["bucket"].to_numpy()
            whole = int(np.flatnonzero(buckets != buckets[-1])[-1]) + 1 if buckets[0] != buckets[-1] else 0
            if whole:  # the last bucket may go on in the next batch
                yield linked(rows.slice(0, whole))
                held = rows.slice(whole).combine_chunks().to_batches()
        if held:
            yield linked(pa.Table.from_batches(held))

    return over


def near_links(prints: DataFrame, radius: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all ids whose fingerprints are within ``radius`` bits of each other.

    ``prints`` has an ``id`` and a distinct ``fingerprint`` a row. The links span each
    component, not each pair of it.
    """
    bands = radius + 1
    edges = [64 * k // bands for k in range(bands + 1)]
    keys = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) * bands + k for k, (a, b) in enumerate(zip(edges, edges[1:]))]
    banded = prints.select("id", "fingerprint", F.explode(F.array(*keys)).alias("band"))
    large = banded.groupBy(F.col("band").alias("large")).agg(F.ceil(F.count("*") / bucket_rows).alias("cuts")).where("cuts > 1")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("cuts"))
    meets = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda x: F.xxhash64("band", F.least(x, own), F.greatest(x, own)))
    bucket = F.explode(F.when(F.col("cuts").isNull(), F.array(F.xxhash64("band"))).otherwise(meets)).alias("bucket")
    dealt = banded.join(large, banded.band == large.large, "left").select("id", "fingerprint", bucket)
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_links(radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint bigint, component_id)`` for every document.

    Documents belong together if a chain of fingerprints, each within ``radius`` bits of the
    next, connects them; the component is named by its smallest key. Documents without words
    have fingerprint 0 and are linked like any other. Keys are integers; a repeated key keeps
    its rows.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "simhash")
    fingerprints(docs.select(F.col(key), F.col(text)), shingle, text).select(F.col(key), "fingerprint").write.parquet(path)
    prints = spark.read.parquet(path)
    distinct = prints.groupBy("fingerprint").agg(F.min(key).cast("bigint").alias("id"))
    component = connected_components(near_links(distinct, radius))
    named = distinct.join(component, distinct.id == component.node, "left")
    named = named.select(F.col("fingerprint").alias("same"), F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, F.col("fingerprint") == F.col("same")).select(key, "fingerprint", "component_id")
