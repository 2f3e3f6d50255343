"""Languages of mixed texts: every word is scored, Viterbi decoding labels the spans.

A word's script leaves the languages that are written in it. Their scores are the log
probabilities of the word's character trigrams, counted over all labelled documents.
Changing the language from one word to the next costs SWITCH. The document's language is
that of most letters.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.sequences import viterbi
from lakemart.llm.text import parts, text_udf, with_members

#: Buckets that trigrams are hashed to: the size of the model for each language.
BUCKETS = 1 << 15
#: Log probability that a change of language costs.
SWITCH = 12.0
#: Least share of a language's words in a script that makes it a candidate for the script.
SCRIPT_SHARE = 0.02
#: Log probability that a word costs in a language that isn't written in its script.
WRONG_SCRIPT = 50.0
#: Words that a worker remembers.
REMEMBERED = 200_000

#: First code points of scripts' ranges (the last one is for all that follows).
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "indic", 0x0E00: "thai", 0x1000: "other", 0x1100: "hangul", 0x1200: "other", 0x1E00: "latin",
    0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "other", 0x3400: "han", 0xA000: "other",
    0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "latin", 0xFB1D: "hebrew", 0xFB50: "arabic",
    0xFE00: "other", 0x20000: "han",
}
_STARTS, _SCRIPTS = np.array(list(SCRIPT_STARTS)), list(SCRIPT_STARTS.values())
SCRIPTS = sorted(set(_SCRIPTS))
SCRIPT_PLACES = np.array([SCRIPTS.index(x) for x in _SCRIPTS])


def letters(word: str) -> str:
    """The letters of a word in lower case."""
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word.lower()))


def features(plain: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all words (none of them empty) in a row, lengths, and scripts of first letters.

    A word has as many trigrams as letters, as a space is put before and behind it. Scripts are
    places in SCRIPTS.
    """
    sizes = np.fromiter(map(len, plain), np.int64, len(plain))
    points = np.frombuffer("".join(f" {x} " for x in plain).encode("utf-32-le"), np.uint32)
    ends = np.cumsum(sizes + 2)
    inside = np.ones(len(points), bool)
    inside[ends - 1] = inside[ends - 2] = False  # trigrams that would reach into the next word
    at = np.flatnonzero(inside)
    mixed = points[at] * np.uint32(0x9E3779B1) + points[at + 1] * np.uint32(0x85EBCA6B) + points[at + 2] * np.uint32(0xC2B2AE35)
    first = points[ends - sizes - 1]
    return (mixed ^ mixed >> np.uint32(15)) % BUCKETS, sizes, SCRIPT_PLACES[np.searchsorted(_STARTS, first, side="right") - 1]


def count_trigrams(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """``(lang, bucket, n)`` over all labelled texts; buckets from BUCKETS on count words by script."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS + len(SCRIPTS), np.int64))
        for batch in batches:
            names, at = batch.column(0).to_pylist(), 0
            for texts in parts(iter([batch.column(1)])):
                found: dict[str, Counter] = defaultdict(Counter)
                for x in texts:
                    found[names[at]].update((x or "").split())
                    at += 1
                for name, counter in found.items():
                    known = [(w, n) for x, n in counter.items() if (w := letters(x))]
                    if not known:
                        continue
                    grams, sizes, script = features([w for w, _ in known])
                    n = np.array([n for _, n in known], np.int64)
                    np.add.at(totals[name], grams, np.repeat(n, sizes))
                    np.add.at(totals[name], BUCKETS + script, n)
        for name, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["lang", "bucket", "n"])

    known = docs.where(F.col(lang).isNotNull()).select(F.col(lang), F.col(text))
    return known.mapInArrow(over, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log probabilities of trigram buckets, and penalties of scripts, for each language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.names = sorted(counts)
        table = np.array([counts[x] for x in self.names], float).reshape(len(self.names), BUCKETS + len(SCRIPTS)).T
        grams = table[:BUCKETS] + 0.5
        self.grams = np.log(grams / grams.sum(axis=0)).astype(np.float32)
        by_script = table[BUCKETS:] / np.maximum(1, table[BUCKETS:].sum(axis=0))
        fits = by_script >= SCRIPT_SHARE
        fits |= ~fits.any(axis=1, keepdims=True)  # a script that no language is written in excludes none
        self.scripts = np.where(fits, 0, -WRONG_SCRIPT).astype(np.float32)


class WordScores:
    """Scores of words by language, remembered from batch to batch."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, {}
        self.table = np.zeros((0, len(model.names) + 1), np.float32)  # scores, then the number of letters

    def of(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores and numbers of letters of the words."""
        if len(self.rows) > REMEMBERED:
            self.rows, self.table = {}, self.table[:0]
        new = [x for x in dict.fromkeys(found) if x not in self.rows]
        if new:
            plain = [letters(x) for x in new]
            sizes = np.fromiter(map(len, plain), np.float32, len(plain))
            scores = np.zeros((len(new), len(self.model.names)), np.float32)
            if sizes.any():
                grams, lengths, script = features([x for x in plain if x])
                scores[sizes > 0] = np.add.reduceat(self.model.grams[grams], np.cumsum(lengths) - lengths) + self.model.scripts[script]
            self.table = np.concatenate([self.table, np.column_stack([scores, sizes])])
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        rows = self.table[np.fromiter(map(self.rows.__getitem__, found), np.int64, len(found))]
        return rows[:, :-1], rows[:, -1]


def spans(texts: list[str | None], scores: WordScores, switch: float = SWITCH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and the language and the letters of each word."""
    found = [(x or "").split() for x in texts]
    lengths = np.array([len(x) for x in found], np.int64)
    flat = [w for x in found for w in x]
    if not flat:
        return lengths, np.zeros(0, np.int64), np.zeros(0)
    values, sizes = scores.of(flat)
    size = values.shape[1]
    return lengths, viterbi(values, lengths, -switch * (1 - np.eye(size, dtype=np.float32))), sizes


def fit(docs: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModel:
    """Count all labelled documents. The model's size depends on the number of languages alone."""
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS + len(SCRIPTS)))
    table = count_trigrams(docs, lang, text).toArrow()
    names, bucket, n = table["lang"].to_pylist(), table["bucket"].to_numpy(), table["n"].to_numpy()
    order: dict[str, list[int]] = defaultdict(list)
    for i, name in enumerate(names):
        order[name].append(i)
    for name, rows in order.items():
        counts[name][bucket[rows]] = n[rows]
    return LanguageModel(counts)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its share of the letters, ``score``, to every document.

    ``und`` and 0: a text that is null or has no letter, or a model without languages.
    Equal shares go to the first language by name. Columns of these names are replaced.
    """
    names = [*model.names, "und"]

    def make():
        scores = WordScores(model)

        def apply(texts: list[str | None]) -> pa.Array:
            if len(names) == 1:
                return pa.array([{"lang_pred": "und", "score": 0.0}] * len(texts))
            lengths, labels, sizes = spans(texts, scores)
            size = len(names) - 1
            text_of = np.repeat(np.arange(len(texts)), lengths)
            held = np.bincount(text_of * size + labels, sizes, len(texts) * size).reshape(-1, size)
            total = held.sum(axis=1)
            best = np.where(total > 0, held.argmax(axis=1), size)
            share = held.max(axis=1) / np.maximum(1, total)
            return pa.StructArray.from_arrays([pa.array([names[i] for i in best]), pa.array(share, pa.float64())], ["lang_pred", "score"])

        return apply

    return with_members(docs, text_udf(make, "struct<lang_pred: string, score: double>")(F.col(text)), ["lang_pred", "score"])
