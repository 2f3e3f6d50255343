"""Quality rules over lines: a conditional random field tells content from boilerplate.

Every line of a document gets features of its characters and its place. A linear-chain
conditional random field, fitted on documents labelled good or bad, scores the lines and
the changes between them; Viterbi decoding marks each line. A document stays if at least
KEEP_SHARE of its word characters are in content lines. Plain counts come along for rules.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.sequences import marginals, viterbi
from lakemart.llm.text import labelled_sample, text_udf, with_members, words

#: Labelled documents that the model is fitted on at most, and the longest of them.
FIT_ROWS, FIT_CHARS = 1_500, 30_000
#: Least share of word characters in content lines.
KEEP_SHARE = 0.5
#: Words of a window that counts as repeated.
WINDOW = 8
#: Fewest words of a document, and the largest percentage of them in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 30

SPACES, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
#: Kinds of bytes: 0 other, 1 white space, 2 symbols, 3 digits, 4 capitals, 5 ends of sentences, 6 shouting and code.
KINDS = np.zeros(256, np.uint8)
for _kind, _members in enumerate((SPACES, SYMBOLS, b"0123456789", bytes(range(65, 91)), b".,;:?", b"!=_{}[]\\/~^"), 1):
    KINDS[list(_members)] = _kind

STATS = "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, content_share: double>"
STATS_NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share"]


def repeated_words(found: list[bytes]) -> int:
    """Words that lie in an 8-word window found twice or more in the text."""
    ids = np.fromiter(map({}.setdefault, found, count()), np.int64, len(found))
    for width in (1, 2, 4):  # name windows of twice the width by their two halves
        if len(ids) <= width:
            return 0
        _, ids, times = np.unique(ids[:-width] * len(found) + ids[width:], return_inverse=True, return_counts=True)
        if len(times) == len(ids):
            return 0
    again = np.flatnonzero(times[ids] > 1)
    edges = np.zeros(len(found) + 1, np.int64)
    edges[again] += 1
    edges[again + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def fails(found: list[bytes]) -> bool:
    """The plain rules: too short, or mostly repeated."""
    return len(found) < LEAST_WORDS or 100 * repeated_words(found) > MOST_REPEATED * len(found)


class Lines:
    """Features of all lines of some texts. Lines without a word are left out."""

    def __init__(self, texts: list[str | None]):
        # A line break ends every text, so that no line runs into the next one.
        data = np.frombuffer("".join(f"{x or ''}\n" for x in texts).encode(), np.uint8)
        ends = np.flatnonzero(data == 10)
        starts = np.r_[0, ends[:-1] + 1][: len(ends)]
        per_text = np.array([(x or "").count("\n") + 1 for x in texts], np.int64)
        kinds = KINDS[data]

        def counted(mask: np.ndarray) -> np.ndarray:
            sums = np.r_[0, np.cumsum(mask, dtype=np.int64)]
            return sums[ends] - sums[starts]

        chars = counted((data & 0xC0) != 0x80)
        by_kind = np.stack([counted(kinds == k) for k in range(1, 7)], axis=1)
        solid = chars - by_kind[:, 0]
        text_of = np.repeat(np.arange(len(texts)), per_text)
        self.chars = np.bincount(text_of, solid, len(texts)).astype(np.int64)
        self.symbols = np.bincount(text_of, by_kind[:, 1], len(texts)).astype(np.int64)
        kept = solid > 0
        self.text_of, self.solid = text_of[kept], solid[kept]
        self.lengths = np.bincount(self.text_of, minlength=len(texts))
        shares = by_kind[kept] / np.maximum(1, chars[kept])[:, None]
        first = np.r_[True, self.text_of[1:] != self.text_of[:-1]][: kept.sum()]
        self.features = np.column_stack([np.ones(kept.sum()), 20 * shares, first])


class LineModel:
    """Weights of features and of changes; label 0 is boilerplate, 1 is content."""

    def __init__(self, texts: list[str], good: np.ndarray, rounds: int = 300, rate: float = 0.2, decay: float = 1e-4):
        lines = Lines(texts)
        size = lines.features.shape[1]
        self.weights, self.moves = np.zeros((size, 2)), np.zeros((2, 2))
        self.weights[0, 1] = 1e-6  # without labels, every line is content
        total = len(lines.solid)
        if not total or len(set(good.tolist())) < 2:
            return
        label = good[lines.text_of]
        seen = np.zeros((2, 2))
        within = lines.text_of[1:] == lines.text_of[:-1]
        np.add.at(seen, (label[:-1][within], label[1:][within]), 1)
        truth = np.eye(2)[label]
        speed = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for _ in range(rounds):
            chance, moved = marginals(lines.features @ self.weights, lines.lengths, self.moves)
            steps = lines.features.T @ (truth - chance) / total, (seen - moved) / total
            for k, (value, step) in enumerate(zip((self.weights, self.moves), steps)):
                speed[k] = 0.9 * speed[k] + step - decay * value
                value += rate * speed[k]

    def content(self, lines: Lines) -> np.ndarray:
        """Whether each line is content."""
        return viterbi(lines.features @ self.weights, lines.lengths, self.moves) == 1


def measure(texts: list[str | None], model: LineModel) -> pa.Array:
    lines = Lines(texts)
    content = np.bincount(lines.text_of, lines.solid * model.content(lines), len(texts))
    repeated, copies, sizes = [], [], []
    for text in texts:
        found = words(text)
        sizes.append(len(found))
        repeated.append(repeated_words(found))
        full = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
        copies.append(len(full) - len(set(full)))
    columns = [sizes, lines.chars, lines.symbols, copies, repeated, content / np.maximum(1, lines.chars)]
    return pa.StructArray.from_arrays([pa.array(x, pa.float64() if n == "content_share" else pa.int64()) for n, x in zip(STATS_NAMES, columns)], STATS_NAMES)


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, chars: int = FIT_CHARS) -> LineModel:
    """Fit on at most ``rows`` labelled documents: all lines of a good one count as content, of a bad one as boilerplate.

    Documents that the plain rules reject anyway teach nothing about lines and are left out.
    """
    texts, good = labelled_sample(docs, labels, "quality", rows, chars)
    useful = [i for i, x in enumerate(texts) if not fails(words(x))]
    return LineModel([texts[i] for i in useful], good[useful])


def judge(docs: DataFrame, model: LineModel, text: str = "text", keep_share: float = KEEP_SHARE) -> DataFrame:
    """Add counts, ``content_share``, ``base_failed`` and ``kept`` to every document.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated 8-word windows.
    Null counts as an empty text, which fails. Columns of these names are replaced.
    """
    measured = with_members(docs, text_udf(lambda: lambda texts: measure(texts, model), STATS)(F.col(text)), STATS_NAMES)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= keep_share))
    )
