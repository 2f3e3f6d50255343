"""Comparing the rows of buckets with each other, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dealt(rows: DataFrame, bucket: str, salt: Column, limit: int, weight: Column | None = None, most: int = 1) -> DataFrame:
    """Rows of all buckets with two rows or more, dealt so that every two rows of a bucket meet.

    A bucket of more than ``limit`` rows, or of more than ``most`` in total ``weight``, is cut
    into parts by a hash of ``salt``, and every two parts meet in a place of their own. The
    columns ``part``, ``low`` and ``high`` are added: the row's part, and the two parts that meet.
    Two rows of one part meet several times, but only once where ``low`` equals ``high``.
    There can be as many buckets as rows, so their sizes are never broadcast.
    """
    cuts = F.ceil(F.count("*") / limit)
    if weight is not None:
        cuts = F.greatest(cuts, F.ceil(F.sum(weight) / most))
    sizes = rows.groupBy(F.col(bucket).alias("same_bucket")).agg(F.count("*").alias("members"), cuts.alias("cuts")).where("members > 1")
    own = F.pmod(F.xxhash64(salt), F.col("cuts"))
    parts = rows.join(sizes.hint("merge"), F.col(bucket) == F.col("same_bucket")).withColumn("part", own)
    met = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda x: F.struct(F.least(x, "part").alias("low"), F.greatest(x, "part").alias("high")))
    return parts.select(*rows.columns, "part", F.inline(met))


def groups(batches: Iterator[pa.RecordBatch], bucket: str = "bucket") -> Iterator[pa.Table]:
    """Runs of rows with the same bucket, a table each, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[bucket].to_numpy(zero_copy_only=False)
        if held and held[-1][bucket][-1].as_py() != batch[bucket][0].as_py():
            yield pa.Table.from_batches(held)
            held = []
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(edges[:-2], edges[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(start, stop - start)])
            held = []
        held.append(batch.slice(edges[-2]))
    if held:
        yield pa.Table.from_batches(held)
