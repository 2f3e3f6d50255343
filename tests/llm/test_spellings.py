"""Near words and their common forms against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from lakemart.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("bucket_words", [spellings.BUCKET_WORDS, 3])
def test_variants_equal_all_pairs(spark, bucket_words):
    draw = random.Random(7)
    words = {"".join(draw.choices("abcàÿ", k=draw.randint(6, 12))) for _ in range(60)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa"}
    for word in sorted(words):
        for _ in range(5):
            i, new = draw.randrange(len(word) + 1), draw.choice("abcàÿ")
            words.add(draw.choice([word[:i] + new + word[i:], word[:i] + new + word[i + 1 :], word[:i] + word[i + 1 :]]))
    counts = {w: draw.choice([4, 5, 6, 25, 30, 125, 700]) for w in sorted(words) if len(w) >= 6}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(3)
    found = {r.word: tuple(r)[1:] for r in spellings.variants(table, bucket_words=bucket_words).collect()}
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: sorted((-counts[x], x) for x in counts if one_edit(w, x)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 5 * n else None for w, n in counts.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    assert found == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[form[w]] for w in form if form[w])


def test_counts_equal_a_plain_count(odd_docs, no_docs):
    expected: Counter = Counter()
    for r in odd_docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = crc32(f"{r.doc_id}:{run}".encode())
            expected[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 5 == 0 else run] += 1
    found = {r.word: r.n for r in spellings.count_words(odd_docs, damage=5).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 6}
    assert spellings.variants(spellings.count_words(no_docs)).isEmpty()
