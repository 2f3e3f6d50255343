"""Quality of documents by attention over their passages.

A document is a bag of passages, and only the whole document has a label. Every passage is
encoded by itself; gated attention, learned with the rest from the document labels, weighs
the passages; a logistic unit scores their weighted mean.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.text import labelled_sample, text_udf, words

#: Words of a passage, hashed features of words, and units of the encoding and the attention.
PASSAGE, FEATURES, UNITS = 64, 1024, 16
#: Labelled documents that the model is fitted on at most, and the longest of them.
FIT_ROWS, FIT_CHARS = 2_000, 12_000
#: Words that a worker remembers.
REMEMBERED = 300_000


class WordFeatures(dict):
    """Two features of a word: itself, and its shape (runs of letters and digits as one sign each)."""

    def __missing__(self, word: bytes) -> int:
        shape = re.sub(rb"[0-9]+", b"9", re.sub(rb"[A-Z]+", b"A", re.sub(rb"[a-z\x80-\xff]+", b"a", word)))
        half = FEATURES // 2
        pair = crc32(word) % half * half + crc32(shape) % half
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = pair
        return pair


def passages(texts: list[str | None], features: WordFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Mean features of every passage, and the number of passages of each text (one at least)."""
    found = [words(x) for x in texts]
    sizes = np.array([len(x) for x in found], np.int64)
    counts = np.maximum(1, -(-sizes // PASSAGE))
    first = np.cumsum(counts) - counts
    pairs = np.fromiter((features[w] for x in found for w in x), np.int64, int(sizes.sum()))
    within = np.arange(len(pairs)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row = np.repeat(first, sizes) + within // PASSAGE
    half, total = FEATURES // 2, int(counts.sum())
    bags = np.zeros(total * FEATURES, np.float32)
    for feature in (pairs // half, half + pairs % half):
        bags += np.bincount(row * FEATURES + feature, minlength=len(bags))
    again = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1  # a word said twice counts as feature 0 as well
    bags += np.bincount(row[again] * FEATURES, minlength=len(bags))
    bags = bags.reshape(total, FEATURES)
    return np.sqrt(bags / np.maximum(1, bags.sum(axis=1, keepdims=True) / 2)), counts


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class PassageModel:
    """Encoder, gated attention and classifier, fitted by Adam on whole-document labels."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        new = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.values = {"encode": new(FEATURES, UNITS), "bias": np.zeros(UNITS, np.float32), "look": new(UNITS, UNITS), "gate": new(UNITS, UNITS), "weigh": new(UNITS), "score": np.zeros(UNITS, np.float32), "base": np.zeros(1, np.float32)}

    def forward(self, bags: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        v, first = self.values, np.cumsum(counts) - counts
        code = np.tanh(bags @ v["encode"] + v["bias"])
        look, gate = np.tanh(code @ v["look"]), sigmoid(code @ v["gate"])
        weight = (look * gate) @ v["weigh"]
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, first), counts))
        weight /= np.repeat(np.add.reduceat(weight, first), counts)
        whole = np.add.reduceat(weight[:, None] * code, first)
        return {"code": code, "look": look, "gate": gate, "weight": weight, "whole": whole, "chance": sigmoid(whole @ v["score"] + v["base"])}

    def slopes(self, bags: np.ndarray, counts: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        v, f, first = self.values, self.forward(bags, counts), np.cumsum(counts) - counts
        error = ((f["chance"] - label) / len(label)).astype(np.float32)
        to_whole = np.repeat(error[:, None] * v["score"], counts, axis=0)
        to_weight = (to_whole * f["code"]).sum(axis=1)
        mean = np.add.reduceat(f["weight"] * to_weight, first)
        to_weight = f["weight"] * (to_weight - np.repeat(mean, counts))
        to_look = to_weight[:, None] * v["weigh"] * f["gate"] * (1 - f["look"] ** 2)
        to_gate = to_weight[:, None] * v["weigh"] * f["look"] * f["gate"] * (1 - f["gate"])
        to_code = f["weight"][:, None] * to_whole + to_look @ v["look"].T + to_gate @ v["gate"].T
        to_code *= 1 - f["code"] ** 2
        return {
            "encode": bags.T @ to_code, "bias": to_code.sum(axis=0), "look": f["code"].T @ to_look, "gate": f["code"].T @ to_gate,
            "weigh": to_weight @ (f["look"] * f["gate"]), "score": f["whole"].T @ error, "base": error.sum(keepdims=True),
        }

    def fit(self, texts: list[str], label: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 7) -> PassageModel:
        if not texts:
            return self
        bags, counts = passages(texts, WordFeatures())
        first, random = np.cumsum(counts) - counts, np.random.default_rng(seed)
        mean, square, turn = {k: 0.0 for k in self.values}, {k: 0.0 for k in self.values}, 0
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for at in range(0, len(order), batch):
                some = order[at : at + batch]
                rows = np.concatenate([np.arange(first[i], first[i] + counts[i]) for i in some])
                turn += 1
                for k, slope in self.slopes(bags[rows], counts[some], label[some]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    square[k] = 0.999 * square[k] + 0.001 * slope**2
                    step = mean[k] / (1 - 0.9**turn) / (np.sqrt(square[k] / (1 - 0.999**turn)) + 1e-8)
                    self.values[k] -= rate * (step + 1e-3 * self.values[k])
        return self


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, chars: int = FIT_CHARS) -> PassageModel:
    """Fit on at most ``rows`` labelled documents, half of them good."""
    return PassageModel().fit(*labelled_sample(docs, labels, "quality", rows, chars))


def score(docs: DataFrame, model: PassageModel, text: str = "text", to: str = "score") -> DataFrame:
    """Add the probability that a document is good. A null or empty text is one empty passage.

    Without labelled documents the score is 0.5. A column named like ``to`` is replaced.
    """

    def make():
        features = WordFeatures()
        return lambda texts: pa.array(model.forward(*passages(texts, features))["chance"].astype(float), pa.float64())

    return docs.withColumn(to, text_udf(make, "double")(F.col(text)))
