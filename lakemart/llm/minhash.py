"""Near-duplicate documents by the share of word shingles they have in common.

A set of shingles gets a SuperMinHash signature: every shingle visits the slots in an order of
its own, and in the k-th slot of its visit it leaves the number k plus a random fraction, if
that is less than what is there. Ranks of one shingle never coincide, so signatures vary less
than those of independent hashes, and a set is done as soon as no later visit can change a slot.

Sets that agree in a band of slots meet in a bucket. There, signatures tell which sets may be
alike, and a spanning forest of these goes on to clusters. Within each cluster, whole sets
are compared, but no longer those that other links connect already (union-find). Copies count
once, and large buckets and clusters are cut into parts that meet pairwise, so no link is lost
and no task grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from lakemart.llm.buckets import dealt, groups
from lakemart.llm.components import connected_components
from lakemart.llm.text import lower_words, text_udf
from lakemart.session import work_dir

#: Slots of a signature (a prime), and slots in a band. Of sets that share 80 %, one pair in 12 million has no band in common.
SLOTS, BAND = 127, 4
BANDS = SLOTS // BAND
#: Standard deviations that a signature's estimate may be off before a pair is given up (one in a billion).
SPREAD = 6
#: Sets of a bucket, and sets and shingles of a cluster, that one task compares.
BUCKET_SETS, CLUSTER_SETS, CLUSTER_SHINGLES = 5_000, 5_000, 4_000_000


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; a shorter text is one shingle, one without words has none."""
    words = lower_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    joined = set(map(b" ".join, zip(*(words[k:] for k in range(shingle))))) if len(words) >= shingle else {b" ".join(words)}
    return np.unique(np.fromiter(map(xxh64_intdigest, joined, repeat(7)), np.uint64, len(joined)))


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread bits for each number."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of SLOTS values for each set. Two sets agree in a slot with the probability of their Jaccard similarity."""
    least = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max, np.uint64)
    flat = least.ravel()
    shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    slot = (shingles % np.uint64(SLOTS)).astype(np.int64)
    step = (mixed(shingles) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for rank in range(SLOTS):
        if not len(shingles):
            break
        fraction = mixed(shingles + np.uint64(rank * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) >> np.uint64(8)
        np.minimum.at(flat, owner * SLOTS + slot, np.uint64(rank << 56) | fraction)
        # Later visits leave ranks above this one: a set whose slots are all below is done.
        open_sets = np.flatnonzero(np.bincount(owner, minlength=len(sets)))
        more = np.zeros(len(sets), bool)
        more[open_sets] = least[open_sets].max(axis=1) >> np.uint64(56) > rank
        left = more[owner]
        shingles, owner, step = shingles[left], owner[left], step[left]
        slot = (slot[left] + step) % SLOTS
    return least


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A key for each band of each signature."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for k in range(BAND):
        keys = mixed(keys * np.uint64(31) + signature[:, k : BANDS * BAND : BAND])
    return keys.view(np.int64)


SKETCH = "struct<size: bigint, digest: binary, marks: binary, bands: array<bigint>>"


def sketches(docs: DataFrame, shingle: int, text: str = "text", to: str = "sketch") -> DataFrame:
    """Add size, digest, signature (a byte a slot) and band keys of every whole text's set of shingles."""

    def apply(texts: list[str | None]) -> pa.Array:
        sets = [shingle_set(x, shingle) for x in texts]
        signature = signatures(sets)
        keys = band_keys(signature)
        columns = [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            pa.array([row.tobytes() for row in signature.astype(np.uint8)], pa.binary()),
            pa.ListArray.from_arrays(pa.array(range(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.ravel())),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "marks", "bands"])

    return docs.withColumn(to, text_udf(lambda: apply, SKETCH)(F.col(text)))


def shingle_sets(docs: DataFrame, shingle: int, text: str = "text", to: str = "shingles") -> DataFrame:
    """Add the shingle hashes of every whole text, packed as 64-bit integers."""

    def apply(texts: list[str | None]) -> pa.Array:
        return pa.array([shingle_set(x, shingle).tobytes() for x in texts], pa.binary())

    return docs.withColumn(to, text_udf(lambda: apply, "binary")(F.col(text)))


def forest(sizes: np.ndarray, marks: np.ndarray, part: np.ndarray | None, alike: int, same: Callable[[int, int], bool] | None) -> list[tuple[int, int]]:
    """Links that connect all rows which chains of alike rows connect; none between connected ones.

    Signatures and sizes rule pairs out; ``same`` decides about the rest, all of which are links without
    it. With ``part``, only rows of different parts are compared.
    """
    share = alike / 100
    # A slot also agrees by chance in one of 256 cases, which only adds.
    least = int(SLOTS * share - SPREAD * (SLOTS * share * (1 - share)) ** 0.5)
    root, links = np.arange(len(sizes)), []
    for i in range(len(sizes) - 1):
        others = np.flatnonzero(root[i + 1 :] != root[i]) + i + 1
        if part is not None:
            others = others[part[others] != part[i]]
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * small >= alike * large]
        others = others[(marks[others] == marks[i]).sum(axis=1) >= least]
        for j in others.tolist():
            if root[i] != root[j] and (same is None or same(i, j)):
                links.append((i, j))
                low, high = sorted((root[i], root[j]))
                root[root == high] = low
    return links


def _linked(alike: int, whole: bool):
    """Task function: sets sorted by bucket to links ``(a, b)`` between their ids."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in groups(batches):
            ids, sizes = bucket["id"].to_numpy(), bucket["size"].to_numpy()
            marks = np.frombuffer(b"".join(bucket["marks"].to_pylist()), np.uint8).reshape(-1, SLOTS)
            part = bucket["part"].to_numpy() if bucket["apart"][0].as_py() else None
            same = None
            if whole:
                sets = [np.frombuffer(x, np.uint64) for x in bucket["shingles"].to_pylist()]

                def same(i: int, j: int) -> bool:
                    both = sizes[i] + sizes[j] - len(np.union1d(sets[i], sets[j]))
                    return 100 * both >= alike * (sizes[i] + sizes[j] - both)

            if links := forest(sizes, marks, part, alike, same):
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return over


def _meeting(dealt_rows: DataFrame, sets: DataFrame, alike: int, columns: list[str]) -> DataFrame:
    """Links between the dealt rows, which get ``columns`` of their set from the stored table ``sets``."""
    bucket = F.xxhash64("group", "low", "high").alias("bucket")
    rows = dealt_rows.select(bucket, (F.col("low") != F.col("high")).alias("apart"), "id", "part")
    placed = rows.join(sets.select(F.col("id").alias("own"), *columns).hint("merge"), F.col("id") == F.col("own")).drop("own")
    return placed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_linked(alike, "shingles" in columns), "a bigint, b bigint")


def clusters(sets: DataFrame, alike: int = 80, bucket_sets: int = BUCKET_SETS) -> DataFrame:
    """``(id, size, group)`` of all sets that may have ``alike`` percent of their shingles in common with another.

    ``sets`` is a stored table with a distinct ``id`` a row and the members of a sketch. Sets that are
    alike are in one group.
    """
    banded = sets.select("id", F.explode("bands").alias("group"))
    maybe = connected_components(_meeting(dealt(banded, "group", F.col("id"), bucket_sets), sets, alike, ["size", "marks"]))
    return maybe.join(sets.select("id", "size").hint("merge"), F.col("node") == F.col("id")).select("id", "size", F.col("component").alias("group"))


def near_links(members: DataFrame, alike: int = 80, cluster_sets: int = CLUSTER_SETS) -> DataFrame:
    """Links ``(a, b)`` that connect all sets of a group with at least ``alike`` percent of their shingles in common.

    ``members`` is a stored table ``(id, group, size, marks, shingles)``. The links span each
    component, not each pair of it.
    """
    placed = dealt(members.select("id", "group", "size"), "group", F.col("id"), cluster_sets, F.col("size"), CLUSTER_SHINGLES)
    return _meeting(placed, members, alike, ["size", "marks", "shingles"])


def near_duplicates(docs: DataFrame, shingle: int = 5, alike: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles bigint, component_id)`` for every document.

    Documents are linked if they share at least ``alike`` percent of all distinct shingles that
    either of them has. Components are named by their smallest key. A text of fewer words than a
    shingle is one shingle; without words (or null) it is linked with nothing. Keys are
    integers; rows with the same key stay apart, and a component whose keys are all null has a null name.

    Only signatures are stored for all documents. Whole sets are made again, from one text
    each, for those that a signature links with others. All joined tables grow with the
    documents, and even a small shuffle can unfold to a large table in the driver, so none is
    broadcast.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "minhash")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = docs.select(F.col(key).alias("key"), F.unhex(F.md5(F.col(text).cast("binary"))).alias("source"), F.col(text).alias("text"))
    found = stored(sketches(texts, shingle).select("key", "source", "sketch.*"), "sketches")
    values = [F.first(c).alias(c) for c in ("source", "size", "marks", "bands")]
    distinct = found.where("size > 0").groupBy("digest").agg(F.min("key").alias("least"), *values)
    sets = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "sets")

    sources = sets.select(F.col("id").alias("own"), F.col("source").alias("from"), "marks")
    near = clusters(sets, alike).join(sources.hint("merge"), F.col("id") == F.col("own"))
    # Copies are dropped before the shuffle, so a text that fills a third of the table moves once a task.
    once = texts.groupBy("source").agg(F.first("text").alias("text"))
    members = shingle_sets(once.join(near.hint("merge"), F.col("source") == F.col("from")), shingle).select("id", "group", "size", "marks", "shingles")
    component = connected_components(near_links(stored(members, "members"), alike))

    named = sets.select("id", "digest", "least").join(component.hint("merge"), F.col("id") == F.col("node"), "left")
    named = named.select("digest", "least", F.coalesce("component", "id").alias("component"))
    first = named.groupBy(F.col("component").alias("of")).agg(F.min("least").cast("bigint").alias("component_id"))
    named = named.join(first.hint("merge"), F.col("component") == F.col("of")).select(F.col("digest").alias("same"), "component_id")
    joined = found.select("key", "size", "digest").join(named.hint("merge"), F.col("digest") == F.col("same"), "left")
    own = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key").cast("bigint"))
    return joined.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), own.alias("component_id"))
