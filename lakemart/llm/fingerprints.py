"""Fingerprints of documents that stay alike under edits, by a randomised edit embedding.

A walk reads a text character by character. At each step it repeats the character or moves
on, as a random table shared by all texts says for this step and character. After an
insertion or deletion, two walks soon fall into step again, so few edits between texts mean
few differences between their walks. A fingerprint keeps BITS bits of the walk, each sampled
at a step drawn evenly from all of them: a bit is overwritten at random steps that become
rarer as the walk goes on. The draws are shared too, so walks of almost equal length keep
the same steps, and equal texts have equal fingerprints.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from lakemart.llm.text import text_udf, with_members

#: Bits of a fingerprint, and steps after which the walk's random table repeats.
BITS, PERIOD = 512, 4096
#: Steps of the longest walk that bits are still sampled from.
LONGEST = 1 << 42
#: Bands of a fingerprint, and bits sampled for each.
BANDS, BAND_BITS = 24, 20
#: Least likeness of near copies.
ALIKE = 0.8
#: Bytes of text whose walks go side by side.
PART = 16_000_000
#: Documents in a range of keys when neighbours are brought together.
RANGE_ROWS = 2_000
#: Texts unpacked at a time.
UNPACKED = 200


@lru_cache(1)
def shared_choices(seed: int = 11) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """Moves by step and character class, sampled bit by slot and class, and the slots that each step overwrites."""
    random = np.random.default_rng(seed)
    moves = random.integers(0, 2, (PERIOD, 256)).astype(np.int64)
    moves[:, 0] = 0  # class 0 stands after the end
    bits = random.integers(0, 2, (BITS, 256)).astype(np.uint8)
    events: dict[int, list[int]] = {}
    for slot in range(BITS):
        step = 1
        while step < LONGEST:
            events.setdefault(step - 1, []).append(slot)
            step = int(step / (1 - random.random())) + 1
    return moves, bits, {k: np.array(v) for k, v in events.items()}


def classes(text: str) -> np.ndarray:
    """A class from 1 to 255 for every code point; small ones keep classes of their own."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (points % np.uint32(255) + 1).astype(np.uint8)


def embed(texts: list[str | None]) -> np.ndarray:
    """Fingerprints as a row of bits for each text; an empty one has no bit set."""
    moves, bits, events = shared_choices()
    found = np.zeros((len(texts), BITS), np.uint8)
    coded = [classes(x or "") for x in texts]
    sizes = np.array([len(x) for x in coded], np.int64)
    chars = np.concatenate([y for x in coded for y in (x, np.zeros(1, np.uint8))] or [np.zeros(0, np.uint8)])
    lane = np.flatnonzero(sizes)
    at = (np.cumsum(sizes + 1) - sizes - 1)[lane]
    step = 0
    while len(lane):
        char = chars.take(at)
        if step in events:
            on = np.flatnonzero(char)
            slots = events[step]
            found[lane[on][:, None], slots] = bits[slots][:, char[on]].T
        at += moves[step % PERIOD].take(char)
        step += 1
        if not step % 128:
            on = chars.take(at) != 0
            if not on.all():
                lane, at = lane[on], at[on]
    return found


def fingerprints(docs: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every whole text: BITS bits as an array of bigints. Null counts as empty."""
    return docs.withColumn(to, text_udf(lambda: printed, "array<bigint>", PART)(F.col(text)))


def printed(texts: list[str | None]) -> pa.Array:
    """The fingerprints of texts as lists of 64-bit integers."""
    numbers = np.packbits(embed(texts), axis=1).view(np.int64).ravel()
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(numbers) + 1, BITS // 64), pa.int32()), pa.array(numbers))


def packed_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` and ``packed``, the whole text compressed: shuffles write far less of it than of the plain one."""

    def apply(texts: list[str | None]) -> pa.Array:
        packed = pa.array((zlib.compress((x or "").encode(), 1) for x in texts), pa.binary())
        return pa.StructArray.from_arrays([printed(texts), packed], ["fingerprint", "packed"])

    found = text_udf(lambda: apply, "struct<fingerprint: array<bigint>, packed: binary>", PART)(F.col(text))
    return with_members(docs, found, ["fingerprint", "packed"])


@arrow_udf(StringType())
def half_replaced(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Packed texts, unpacked, whose second half gives way to as many first characters of the other packed text."""

    def edited(text: str, other: str) -> str:
        half = len(text) // 2
        return text[: len(text) - half] + other[:half]

    for columns in batches:
        for start in range(0, len(columns[0]), UNPACKED):
            pairs = zip(*(column.slice(start, UNPACKED).to_pylist() for column in columns))
            yield pa.array([edited(*(zlib.decompress(x).decode() for x in pair)) for pair in pairs], pa.string())


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are: 1 for equal ones, about 0 for unrelated ones."""
    differing = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return F.greatest(F.lit(0.0), 1 - 2 * differing / BITS)


def bands(fingerprint: Column, count: int = BANDS, size: int = BAND_BITS, seed: int = 23) -> Column:
    """A key for each band, made of ``size`` sampled bits. Near copies share a band with high probability."""
    random, keys = np.random.default_rng(seed), []
    for band in range(count):
        masks = [0] * (BITS // 64)
        for bit in random.choice(BITS, size, replace=False).tolist():
            masks[bit // 64] |= 1 << bit % 64
        masked = [fingerprint[i].bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for i, m in enumerate(masks) if m]
        keys.append(F.xxhash64(F.lit(band), *masked))
    return F.array(*keys)


def verified(prints: DataFrame, queries: DataFrame, key: str = "doc_id", alike: float = ALIKE) -> DataFrame:
    """``(query, key, likeness)``: all documents that share a band with a query and are alike enough.

    Both tables have a key and a ``fingerprint``; equal fingerprints count once on either side, as
    their smallest key, so copies aren't paired with each other.
    """

    def banded(frame: DataFrame, name: str) -> DataFrame:
        distinct = frame.groupBy(F.col("fingerprint").alias(f"{name}_print")).agg(F.min(key).alias(name))
        return distinct.withColumn("band", F.explode(bands(F.col(f"{name}_print"))))

    pairs = banded(queries, "query").join(banded(prints, "found"), "band").where("query <> found")
    pairs = pairs.withColumn("likeness", likeness(F.col("query_print"), F.col("found_print"))).where(F.col("likeness") >= alike)
    return pairs.select("query", F.col("found").alias(key), "likeness").distinct()


def with_next(docs: DataFrame, columns: list[str], key: str = "doc_id") -> DataFrame:
    """Add ``next_<column>``: the value in the row with the next larger key; the last row gets the first one's.

    Given columns of these names are replaced. Rows are dealt into ranges of keys. The first row of each range is also put at the end of
    the range before, so every row finds its neighbour there, and rows move once.
    """
    given, key, docs = docs.columns, "key", docs.select(F.col(key).alias("key"), F.struct("*").alias("given"))
    keys = docs.select(key)
    ranges = max(2, keys.count() // RANGE_ROWS)
    cuts = keys.approxQuantile(key, [k / ranges for k in range(1, ranges)], 0.2 / ranges)
    splits = [float("-inf"), *sorted(set(cuts or [0.0])), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="as_double", outputCol="key_range")

    def ranged(frame: DataFrame) -> DataFrame:
        return bucketizer.transform(frame.withColumn("as_double", F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))))).drop("as_double")

    firsts = sorted((r[0], r[1]) for r in ranged(keys).groupBy("key_range").agg(F.min(key)).collect())
    if not firsts:
        return docs.select("given.*", *[F.col("given")[c].alias(f"next_{c}") for c in columns])
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts) if first is not None]
    guests = F.inline(F.array(*[F.struct(F.lit(first).alias("first_key"), F.lit(home).alias("guest_of")) for first, home in before]))
    dealt = ranged(docs).join(F.broadcast(docs.sparkSession.range(1).select(guests)), F.col(key) == F.col("first_key"), "left")
    own, guest = F.struct(F.lit(False).alias("guest"), F.col("key_range").alias("home")), F.struct(F.lit(True).alias("guest"), F.col("guest_of").alias("home"))
    dealt = dealt.withColumn("place", F.explode(F.when(F.col("guest_of").isNull(), F.array(own)).otherwise(F.array(own, guest))))
    order = Window.partitionBy("place.home").orderBy("place.guest", key)
    found = dealt.select("given", "place", F.lead(F.struct(*[F.col("given")[c].alias(f"next_{c}") for c in columns])).over(order).alias("next"))
    kept = [F.col("given")[c].alias(c) for c in given if c not in {f"next_{c}" for c in columns}]
    return found.where("not place.guest").select(*kept, "next.*")
