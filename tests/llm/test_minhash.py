"""Groups of documents with common shingles against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lakemart.llm import minhash


def shingles(text: str | None, size: int = 2) -> set[str]:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(rows: list[tuple]) -> list[int]:
    """The smallest id that each row reaches over links of 80 % common shingles."""
    sets = [shingles(r[1]) for r in rows]
    root = [r[0] for r in rows]
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    while True:
        before = list(root)
        for i, j in pairs:
            root[i] = root[j] = min(root[i], root[j])
        if root == before:
            return root


@pytest.fixture(scope="module")
def families():
    """Made-up texts: copies, near copies, chains of edits, and texts that share one long passage."""
    draw = random.Random(12)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n", "one", "One", "two words", "two  words", "two words two"]
    for _ in range(25):
        base = [word() for _ in range(draw.choice([5, 12, 40, 300]))]
        texts += [" ".join(base), " ".join(base)]
        for _ in range(8):
            base = list(base)
            for _ in range(draw.randint(1, max(1, len(base) // 25))):
                base[draw.randrange(len(base))] = word()
            texts.append(" ".join(base))
    texts += [" ".join([*passage, *(word() for _ in range(draw.randint(2, 60)))]) for _ in range(80)]
    draw.shuffle(texts)
    return list(enumerate(texts, 100))


def test_groups_equal_all_pairs(spark, families):
    rows = [(i, x, "own") for i, x in families]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs, shingle=2).collect()}
    assert found == {r[0]: (len(shingles(r[1])), root) for r, root in zip(rows, components(rows))}


def test_small_parts_lose_no_link(spark, families, tmp_path):
    rows = [(i, x) for i, x in families if shingles(x)]
    docs = minhash.shingle_sets(minhash.sketches(spark.createDataFrame(rows, "id bigint, text string"), 2), 2)
    docs.select("id", "sketch.*", "shingles").dropDuplicates(["digest"]).write.parquet(f"{tmp_path}/sets")
    sets = spark.read.parquet(f"{tmp_path}/sets")
    near = minhash.clusters(sets, 80, bucket_sets=3).select("id", "group").join(sets, "id")
    near.write.parquet(f"{tmp_path}/members")
    links = minhash.near_links(spark.read.parquet(f"{tmp_path}/members"), 80, cluster_sets=3).collect()
    kept = {r.id for r in sets.select("id").collect()}
    left = [r for r in rows if r[0] in kept]
    root = {r[0]: r[0] for r in left}
    for _ in left:
        for r in links:
            root[r.a] = root[r.b] = min(root[r.a], root[r.b])
    assert root == dict(zip((r[0] for r in left), components(left)))


def test_signatures_estimate_the_common_share():
    draw = np.random.default_rng(3)
    shingles = draw.integers(0, 1 << 63, 60_000, np.int64).astype(np.uint64)
    for size in (10, 1_000, 20_000):
        a, b = shingles[:size], shingles[size // 5 : size + size // 5]
        one, two, alone = minhash.signatures([a, b, a[:1]])
        assert abs((one == two).mean() - 2 / 3) < 0.2
        assert len(np.unique(alone >> np.uint64(56))) == minhash.SLOTS


def test_null_and_repeated_keys(spark, no_docs):
    text = "a text of more than two words"
    rows = [(None, text), (7, text), (7, "quite another text under this key"), (9, text + " indeed"), (None, "alone without a key"), (None, None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), shingle=2).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [(0, 0, 0), (0, 3, 0), (0, 6, 7), (7, 5, 7), (7, 6, 7), (9, 7, 7)]
    assert minhash.near_duplicates(no_docs).isEmpty()


def test_no_table_passes_through_the_driver(spark, families):
    docs = spark.createDataFrame(families, "doc_id bigint, text string")
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1b")  # any broadcast fails
    try:
        found = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs, shingle=2).collect()}
    finally:
        spark.conf.set(limit, before)
    assert found == dict(zip((r[0] for r in families), components(families)))
