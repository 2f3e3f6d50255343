"""Words that differ by one letter, and the common form of rare spellings.

Words within one edit of each other agree in the first or in the last half of the shorter
one, so they meet in a bucket of words that share this half. There, every (position, letter)
has a bit set over the bucket's words. A word is read letter by letter, and a few operations on
whole bit sets keep track of all words that agree so far, and of those with one letter
changed, added or left out, whose letters stand one place further on or back.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.buckets import dealt, groups
from lakemart.llm.text import parts
from lakemart.session import work_dir

#: Fewest letters and occurrences of a word.
LETTERS, TIMES = 6, 5
#: How much more frequent a word's common form is at least.
FACTOR = 5
#: Words of a bucket that one task compares with each other.
BUCKET_WORDS = 4_000
#: Distinct words that a task counts before it hands them on.
HELD = 300_000


def count_words(docs: DataFrame, damage: int | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(word, n)`` of all runs of Latin letters in whole texts, with A to Z in lower case; null texts have none.

    Runs shorter than LETTERS are left out. With ``damage``, one in so many of a document's
    distinct runs loses a letter, chosen by a checksum of key and run (a null key counts as
    empty): typing errors whose right form is known.
    """

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = re.compile("[A-Za-zÀ-ÿ]{%d,}" % LETTERS).findall
        held: Counter = Counter()

        def out() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
            held.clear()
            return found

        for batch in batches:
            keys = iter(batch.column(0).to_pylist())
            for texts in parts([batch.column(1)]):
                for x in texts:
                    start = crc32(f"{next(keys) or ''}:".encode())
                    # Lower-casing bytes leaves letters beyond Z alone.
                    found = runs((x or "").encode().lower().decode())
                    if not damage:
                        held.update(found)
                        continue
                    for word, n in Counter(found).items():
                        drawn = crc32(word.encode(), start)
                        if drawn % damage == 0:
                            at = drawn % len(word)
                            word = word[:at] + word[at + 1 :]
                        held[word] += n
                if len(held) > HELD:
                    yield out()
        if held:
            yield out()

    counted = docs.select(F.col(key).cast("string"), text).mapInArrow(over, "word string, n bigint")
    return counted.where(F.length("word") >= LETTERS).groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """Bit sets over some words by position and letter."""

    def __init__(self, words: list[str]):
        self.places: dict[tuple[int, str], int] = defaultdict(int)
        self.sizes: dict[int, int] = defaultdict(int)
        for k, word in enumerate(words):
            self.sizes[len(word)] |= 1 << k
            for place in enumerate(word):
                self.places[place] |= 1 << k
        self.all = (1 << len(words)) - 1

    def near(self, word: str, half: int = 0) -> tuple[int, int]:
        """The words with exactly one letter more, less or changed, and those that begin with the same ``half`` letters."""
        at, sizes = self.places.get, self.sizes.get
        same, changed, longer, shorter, start = self.all, 0, 0, 0, self.all
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            changed = changed & here | same & ~here
            longer = (longer | same) & at((i + 1, letter), 0)
            shorter = shorter & at((i - 1, letter), 0) | same
            same &= here
            if i + 1 == half:
                start = same
        size = len(word)
        return changed & sizes(size, 0) | (longer | same) & sizes(size + 1, 0) | shorter & sizes(size - 1, 0), start


FOUND = "word string, n_near bigint, near_word string, near_n bigint"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word of a bucket, how many words are near it there, and the most frequent of them."""
    found: list[tuple] = []

    def out() -> pa.RecordBatch:
        columns = [pa.array(x, t) for x, t in zip(zip(*found), (pa.string(), pa.int64(), pa.string(), pa.int64()))]
        found.clear()
        return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "near_word", "near_n"])

    for bucket in groups(batches):
        side, size, _, low, high = bucket["bucket"][0].as_py().split(":")
        size = int(size)
        # The lowest bit of a set is the most frequent word, then the first by code points.
        rows = sorted(zip(*(bucket[c].to_pylist() for c in ("word", "n", "part"))), key=lambda r: (-r[1], r[0]))
        index = PositionIndex([r[0] for r in rows])
        own = defaultdict(int)
        if low != high:  # words of one part have met elsewhere
            for k, r in enumerate(rows):
                own[r[2]] |= 1 << k
        both_longer = index.sizes.get(size + 1, 0)
        for word, _, part in rows:
            near, start = index.near(word, size // 2)
            near &= ~own.get(part, 0)
            if side == "end":  # words with the same start as well met by that
                near &= ~start
            if len(word) > size:
                near &= ~both_longer
            if near:
                best = rows[(near & -near).bit_length() - 1]
                found.append((word, near.bit_count(), *best[:2]))
        if len(found) > HELD:
            yield out()
    if found:
        yield out()


def halves(word: Column) -> Column:
    """The buckets of a word: its halves, once as the shorter and once as the longer word of a pair."""
    keys = []
    for less in (0, 1):
        size = F.length(word) - less
        half = F.floor(size / 2).cast("int")
        start, end = F.substr(word, F.lit(1), half), F.substr(word, F.length(word) - (size - half) + 1)
        keys += [F.concat_ws(":", F.lit(name), size, part) for name, part in (("start", start), ("end", end))]
    return F.array(*keys)


def near_words(words: DataFrame, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """``(word, n_near, near_word, near_n)`` for words with others one edit away: their number and the most frequent one.

    ``words`` has distinct words (letters only) and their counts ``n``; ties go to the first by code points.
    """
    placed = words.select("word", "n", F.explode(halves(F.col("word"))).alias("half"))
    met = dealt(placed, "half", F.col("word"), bucket_words).select("word", "n", "part", F.concat_ws(":", "half", "low", "high").alias("bucket"))
    found = met.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compare, FOUND)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word"))).alias("best")
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return merged.select("word", "n_near", F.col("best.word").alias("near_word"), (-F.col("best.n")).alias("near_n"))


def variants(counts: DataFrame, times: int = TIMES, factor: int = FACTOR, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``counts`` that occurs ``times`` or more.

    ``form`` is the most frequent near word if it is ``factor`` times as frequent, else null;
    ``root`` is where the chain of forms ends, the word itself without a form.
    """
    spark = counts.sparkSession
    path = work_dir(spark, "spellings")
    counts.where(F.col("n") >= times).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    near = near_words(words, bucket_words).withColumnRenamed("word", "of")
    formed = F.col("near_n") >= factor * F.col("n")
    rows = words.join(near, F.col("word") == F.col("of"), "left").select(
        "word", F.when(formed, F.col("near_word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(formed, F.col("near_n")).alias("form_n"),
    )
    rows.write.parquet(f"{path}/forms")
    rows = spark.read.parquet(f"{path}/forms")
    # Each link leads to a word that is several times as frequent, so chains are short.
    links = rows.where("form is not null").select(F.col("word").alias("link"), F.col("form").alias("onward"))
    ends, turn = links.select(F.col("link").alias("from"), F.col("onward").alias("root")), 0
    while True:
        ends.write.parquet(f"{path}/roots/{turn}")
        ends, turn = spark.read.parquet(f"{path}/roots/{turn}"), turn + 1
        further = ends.join(links, F.col("root") == F.col("link"), "left")
        if further.where("onward is not null").isEmpty():
            break
        ends = further.select("from", F.coalesce("onward", "root").alias("root"))
    return rows.join(ends, F.col("word") == F.col("from"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
