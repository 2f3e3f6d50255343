"""A small recurrent language model over words, and the log-probability of whole documents.

The network is a gated recurrent unit. Its output is factored: first the class of the next
word, then the word within the class. Classes hold the most frequent words; all others share
a last class, in which words have their share of the corpus counts. It learns by truncated
backpropagation from every training document in full: tasks learn side by side, and after each
pass their networks are averaged. It scores a document in one go, since the state is carried
from window to window. Word counts cover the whole training corpus: frequent words are looked
up in the tasks, rare ones are joined.
"""

from __future__ import annotations

import copy
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.sequences import Steps
from lakemart.llm.text import lower_words, parts, text_udf
from lakemart.session import work_dir

#: Units of the network, classes of the output, and words in each class.
UNITS, CLASSES, MEMBERS = 32, 48, 64
#: Most frequent words that every task knows the counts of, and the longest of them in bytes.
KNOWN, KNOWN_BYTES = 200_000, 40
#: Tokens that one task learns from: a mean of barely trained networks knows little.
TASK_TOKENS = 2_000_000
#: Pieces that a network is cut into, so that networks are averaged in many tasks.
PIECES = 32
#: Distinct words that a task counts before it hands them on.
HELD = 300_000
#: Bytes of text scored at a time, and tokens whose probabilities are computed at a time.
PART, FLUSH = 16_000_000, 16_384
#: The token that ends a document. No word is empty.
END = b""


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)`` over all tokens of all texts; the empty word counts the documents' ends."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def out() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
            held.clear()
            return found

        for texts in parts(batch.column(0) for batch in batches):
            for x in texts:
                held.update(lower_words(x))
            held[END] += len(texts)
            if len(held) > HELD:
                yield out()
        if held:
            yield out()

    return docs.select(text).mapInArrow(over, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """All short words from the lowest count on at which there are at most ``most`` of them.

    The limit comes from the number of words by count, a small table, so words aren't sorted.
    """
    short = counts.where(F.octet_length("word") <= KNOWN_BYTES)
    by_count = short.groupBy("n").agg(F.count("*").alias("words"))
    reached = by_count.withColumn("so_far", F.sum("words").over(Window.orderBy(F.desc("n"))))
    least = reached.where(F.col("so_far") <= most).agg(F.min("n")).first()[0]
    return short.where(F.col("n") >= F.lit(least).cast("bigint"))


class Vocabulary:
    """The most frequent words with their counts; a word's number is its place."""

    def __init__(self, words: list[bytes], counts: list[int], total: int, distinct: int):
        self.words, self.counts, self.total, self.distinct = words, np.array(counts, np.int64), total, distinct
        self.inner = min(len(words), CLASSES * MEMBERS)  # words that the network knows itself
        outside = total - int(self.counts[: self.inner].sum()) + distinct - self.inner + 1
        self.outside_log = float(np.log10(max(1, outside)))
        # The last number stands for all other words; their counts are joined later.
        self.count_log = np.r_[np.log10(self.counts + 1.0), 0.0]

    @property
    def numbers(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(self.words)}


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def shares(x: np.ndarray) -> np.ndarray:
    """Softmax, in place; see :func:`log_share`."""
    np.exp(x, out=x)
    x /= np.einsum("ij->i", x)[:, None]
    return x


def log_share(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log softmax of one column in each row. States lie within -1 and 1, so the sums stay far from overflow."""
    picked = x[np.arange(len(x)), at]
    return picked - np.log(np.einsum("ij->i", np.exp(x, out=x)))


class RecurrentModel:
    """Gated recurrent unit with class-factored output; tokens are numbers up to CLASSES * MEMBERS (all others)."""

    OTHER = CLASSES * MEMBERS

    def __init__(self, counts: np.ndarray, seed: int = 5):
        random = np.random.default_rng(seed)
        start = np.zeros(self.OTHER)
        start[: min(len(counts), self.OTHER)] = counts[: self.OTHER]
        classes = np.r_[start.reshape(CLASSES, MEMBERS).sum(axis=1), counts[self.OTHER :].sum() + 1]
        normal = lambda *shape: (0.1 * random.standard_normal(shape)).astype(np.float32)
        self.values = {
            "read": normal(self.OTHER + 1, 3 * UNITS),  # what each token adds to the gates
            "turn": normal(UNITS, 3 * UNITS),
            "class": normal(UNITS, CLASSES + 1),
            "class_base": np.log(classes / classes.sum() + 1e-6).astype(np.float32),
            "word": normal(CLASSES, UNITS, MEMBERS),
            "word_base": np.log(start.reshape(CLASSES, MEMBERS) + 1e-2).astype(np.float32),
        }
        self.squares = {k: np.full_like(v, 1e-3) for k, v in self.values.items()}

    def step(self, read: np.ndarray, state: np.ndarray, turn: np.ndarray, out: np.ndarray) -> np.ndarray:
        """New state after a token; ``read`` is what the token adds, ``turn`` has the weights of each part in one block."""
        turned = state @ turn
        gates = turned[:2]
        gates += read[:2]
        keep, reset = sigmoid(gates)
        new = np.multiply(reset, turned[2], out=turned[2])
        new += read[2]
        np.tanh(new, out=new)
        np.subtract(state, new, out=out)
        out *= keep
        out += new
        return out

    def log_chances(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Natural log of each token's probability; for other words, of their class."""
        v, order = self.values, np.argsort(tokens.astype(np.uint16), kind="stable")  # each class is one slice
        tokens, states = tokens[order], states[order]
        group, member = tokens // MEMBERS, tokens % MEMBERS
        chances = log_share(states @ v["class"] + v["class_base"], group)
        edges = np.searchsorted(group, np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(edges)):
            at = slice(edges[c], edges[c + 1])
            chances[at] += log_share(states[at] @ v["word"][c] + v["word_base"][c], member[at])
        found = np.empty_like(chances)
        found[order] = chances
        return found

    def score(self, tokens: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
        """Log probability of every token of whole documents, side by side; ``first`` is read before each."""
        found, steps, before = np.zeros(len(tokens), np.float64), Steps(lengths), np.roll(tokens, 1)
        before[steps.first] = first
        table, parts = self.values["read"].reshape(-1, UNITS), np.arange(3)[:, None]
        turn = np.ascontiguousarray(self.values["turn"].reshape(UNITS, 3, UNITS).transpose(1, 0, 2))
        state = np.zeros((len(steps.first), UNITS), np.float32)
        places, held = [], 0
        for t, n, at in steps.forward():
            places.append(at)
            held += n
            if held >= FLUSH or t + 1 == steps.longest:
                where, end = np.concatenate(places), 0
                read, states = table.take(3 * before[where] + parts, axis=0), np.empty((held, UNITS), np.float32)
                for n in map(len, places):
                    now, end = slice(end, end + n), end + n
                    state = self.step(read[:, now], state[:n], turn, states[now])
                found[where] = self.log_chances(states, tokens[where])
                places, held = [], 0
        return found

    def learn(self, before: np.ndarray, after: np.ndarray, fresh: np.ndarray, state: np.ndarray, rate: float) -> np.ndarray:
        """One window of truncated backpropagation over ``(steps, lanes)`` tokens; returns the last state.

        Only what a step needs from its neighbours is computed step by step, the rest once for the window.
        """
        v, (length, lanes) = self.values, before.shape
        read, going = v["read"][before], ~fresh[:, :, None]
        olds, gates, held, new = (np.empty((length, lanes, n * UNITS), np.float32) for n in (1, 2, 1, 1))
        states = np.empty((length, lanes, UNITS), np.float32)
        for t in range(length):
            old = np.multiply(state, going[t], out=olds[t])
            turn = old @ v["turn"]
            both = np.add(read[t, :, : 2 * UNITS], turn[:, : 2 * UNITS], out=gates[t])
            both *= 0.5
            np.tanh(both, out=both)
            both *= 0.5
            both += 0.5
            held[t] = turn[:, 2 * UNITS :]
            fresh_state = np.multiply(both[:, UNITS:], held[t], out=new[t])
            fresh_state += read[t, :, 2 * UNITS :]
            np.tanh(fresh_state, out=fresh_state)
            state = np.subtract(old, fresh_state, out=states[t])
            state *= both[:, :UNITS]
            state += fresh_state

        # Tokens in the order of their classes, so that each class is one slice.
        order = np.argsort(after.ravel(), kind="stable")
        tokens, rows = after.ravel()[order], np.arange(after.size)
        group, member = tokens // MEMBERS, tokens % MEMBERS
        sorted_states = states.reshape(-1, UNITS)[order]
        slopes = {k: np.zeros_like(v[k]) for k in ("word", "word_base")}
        error = shares(sorted_states @ v["class"] + v["class_base"])
        error[rows, group] -= 1
        slopes["class"], slopes["class_base"] = sorted_states.T @ error, error.sum(axis=0)
        down = error @ v["class"].T
        edges = np.searchsorted(group, np.arange(CLASSES + 1))
        chances = np.empty((edges[-1], MEMBERS), np.float32)
        for c in np.flatnonzero(np.diff(edges)):
            at = slice(edges[c], edges[c + 1])
            np.add(sorted_states[at] @ v["word"][c], v["word_base"][c], out=chances[at])
        chances = shares(chances)
        chances[rows[: edges[-1]], member[: edges[-1]]] -= 1
        for c in np.flatnonzero(np.diff(edges)):
            at = slice(edges[c], edges[c + 1])
            slopes["word"][c], slopes["word_base"][c] = sorted_states[at].T @ chances[at], chances[at].sum(axis=0)
            down[at] += chances[at] @ v["word"][c].T
        back = np.empty_like(down)
        back[order] = down
        back = back.reshape(length, lanes, UNITS)

        keep, reset = gates[:, :, :UNITS], gates[:, :, UNITS:]
        to_new = (1 - keep) * (1 - new**2)
        to_keep, to_reset = (olds - new) * keep * (1 - keep), held * reset * (1 - reset)
        reads, turns = (np.empty((length, lanes, 3 * UNITS), np.float32) for _ in range(2))
        carried, back_turn = np.zeros((lanes, UNITS), np.float32), np.ascontiguousarray(v["turn"].T)
        for t in range(length - 1, -1, -1):
            here, turn = back[t], turns[t]
            here += carried
            inner = np.multiply(here, to_new[t], out=reads[t, :, 2 * UNITS :])
            np.multiply(here, to_keep[t], out=turn[:, :UNITS])
            np.multiply(inner, to_reset[t], out=turn[:, UNITS : 2 * UNITS])
            np.multiply(inner, reset[t], out=turn[:, 2 * UNITS :])
            np.matmul(turn, back_turn, out=carried)
            here *= keep[t]
            carried += here
            carried *= going[t]
        reads[:, :, : 2 * UNITS] = turns[:, :, : 2 * UNITS]
        slopes["turn"] = olds.reshape(-1, UNITS).T @ turns.reshape(-1, 3 * UNITS)
        for k, slope in slopes.items():
            self._move(k, slice(None), slope / lanes, rate)
        some, place = np.unique(before.ravel(), return_inverse=True)
        cells = (place[:, None] * (3 * UNITS) + np.arange(3 * UNITS)).ravel()
        sums = np.bincount(cells, reads.ravel()).reshape(len(some), -1)
        self._move("read", some, (sums / lanes).astype(np.float32), rate)
        return state

    def _move(self, name: str, at, slope: np.ndarray, rate: float) -> None:
        squares = self.squares[name][at] + slope**2
        self.squares[name][at] = squares
        self.values[name][at] -= rate * slope / np.sqrt(squares)

    def read(self, docs: list[np.ndarray], first: int, random: np.random.Generator, lanes: int = 256, window: int = 20, rate: float = 0.3) -> None:
        """Learn from whole documents, laid end to end in lanes; a document starts with an empty state."""
        order = [docs[i] for i in random.permutation(len(docs))]
        after = np.concatenate(order)
        begins = np.zeros(len(after), bool)
        begins[np.cumsum([0, *map(len, order[:-1])])] = True
        before = np.where(begins, first, np.r_[first, after[:-1]])
        size = -(-len(after) // (lanes * window)) * window  # steps of a lane; the rest begins anew
        cut = lambda x: np.resize(x, lanes * size).reshape(lanes, size).T
        before, after, begins = cut(before), cut(after), cut(begins)
        state = np.zeros((lanes, UNITS), np.float32)
        for t in range(0, size, window):
            state = self.learn(before[t : t + window], after[t : t + window], begins[t : t + window], state, rate)

    def flat(self) -> np.ndarray:
        """All weights and their sums of squared slopes in one row."""
        return np.concatenate([x.ravel() for part in (self.values, self.squares) for x in part.values()])

    def load(self, flat: np.ndarray) -> None:
        """Take over what :meth:`flat` gave."""
        for part in (self.values, self.squares):
            for name, x in part.items():
                part[name], flat = flat[: x.size].reshape(x.shape).astype(np.float32), flat[x.size :]


def numbered(text: str | None, numbers: dict[bytes, int], other: int) -> tuple[np.ndarray, list[bytes]]:
    """The numbers of a text's tokens, and its words."""
    found = lower_words(text)
    ids = np.fromiter(map(numbers.get, chain(found, [END]), repeat(other)), np.int64, len(found) + 1)
    return ids, found


@lru_cache(1)
def _numbers(words: bytes) -> dict[bytes, int]:
    return {w: i for i, w in enumerate(words.split(b" "))}


def mean_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of one piece of many networks, weighted by the tokens that each learned from."""
    total, tokens = 0.0, 0
    for batch in batches:
        for piece, n, weights in zip(*(column.to_pylist() for column in batch.columns)):
            total, tokens = total + n * np.frombuffer(weights, np.float32).astype(np.float64), tokens + n
    mean = (total / tokens).astype(np.float32).tobytes()
    yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([tokens], pa.int64()), pa.array([mean], pa.binary())], PIECE_NAMES)


PIECE, PIECE_NAMES = "piece int, tokens bigint, weights binary", ["piece", "tokens", "weights"]


def learn_pass(texts: DataFrame, words: list[bytes], model: RecurrentModel, seed: int) -> int:
    """Let ``model`` learn once from every text of a one-column table; returns the number of tokens read.

    Each task starts from the same network and learns from all its texts, one part after the
    other. The model becomes the mean of the tasks' networks.
    """
    shared = texts.sparkSession.sparkContext.broadcast((words, model))

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = shared.value
        numbers, other = {w: i for i, w in enumerate(known)}, RecurrentModel.OTHER
        network, random, tokens = copy.deepcopy(start), np.random.default_rng(seed), 0
        for some in parts((batch.column(0) for batch in batches), PART):
            docs = [numbered(x, numbers, other)[0] for x in some]
            network.read(docs, numbers.get(END, other), random)
            tokens += sum(map(len, docs))
        if tokens:
            cut = [x.tobytes() for x in np.array_split(network.flat(), PIECES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([tokens] * PIECES, pa.int64()), pa.array(cut, pa.binary())], PIECE_NAMES)

    means = texts.mapInArrow(over, PIECE).groupBy("piece").applyInArrow(mean_piece, PIECE).collect()
    shared.unpersist()
    if means:
        model.load(np.concatenate([np.frombuffer(r.weights, np.float32) for r in sorted(means)]))
    return means[0].tokens if means else 0


def fit(docs: DataFrame, counts: DataFrame, text: str = "text", epochs: int = 2, seed: int = 5) -> tuple[Vocabulary, RecurrentModel]:
    """Vocabulary of the whole corpus, and a network that learned from all its documents ``epochs`` times.

    ``counts`` is the stored result of :func:`count_words`. Documents are dealt to tasks by a hash
    of the whole row, and the number of tasks depends on the corpus alone, so the weights are the
    same on every cluster, and a lost executor costs a bounded number of tokens.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = sorted(((-r.n, r.word.encode()) for r in most_frequent(counts, KNOWN).collect()))
    vocabulary = Vocabulary([w for _, w in frequent], [-n for n, _ in frequent], *total)
    model = RecurrentModel(vocabulary.counts)
    rows = docs.select(text, F.xxhash64(*docs.columns).alias("place"))
    tasks = 1 + vocabulary.total // TASK_TOKENS
    # Each task hands on a whole network, so there are no more tasks than this, however the session deals rows.
    rows = rows.repartition(tasks, "place").sortWithinPartitions("place").coalesce(tasks)
    for epoch in range(epochs):
        learn_pass(rows.select(text), vocabulary.words[: vocabulary.inner], model, seed + epoch)
    return vocabulary, model


SCORES = "struct<n_tokens: bigint, n_known: bigint, count_log: double, model_log: double, rare: array<string>>"


def score(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: RecurrentModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, n_known, base_score, score)`` of every whole document.

    ``base_score`` is the log10 probability by word counts alone (one is added to each),
    ``score`` the model's. A null text is an empty one: only its end is scored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((b" ".join(vocabulary.words), vocabulary.count_log, model))
    known, outside = len(vocabulary.words), vocabulary.outside_log

    def make():
        words, count_log, network = shared.value
        numbers = _numbers(words) if known else {}
        first = min(numbers.get(END, known), network.OTHER)

        def apply(texts: list[str | None]) -> pa.Array:
            ids, rare, ends = [], [], [0]
            for x in texts:
                some, found = numbered(x, numbers, known)
                ids.append(some)
                rare += [found[i] for i in np.flatnonzero(some[:-1] == known)]
                ends.append(len(rare))
            lengths, flat = np.array([len(x) for x in ids], np.int64), np.concatenate(ids)
            starts = np.cumsum(lengths) - lengths
            inner = np.where((flat >= network.OTHER) | (flat == known), network.OTHER, flat)
            chance = network.score(inner, lengths, first) / np.log(10)
            logs = count_log[flat]
            chance += np.where(inner == network.OTHER, logs - outside, 0)
            columns = [pa.array(lengths), *[pa.array(np.add.reduceat(x, starts)) for x in ((flat < known).astype(np.int64), logs, chance)]]
            columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare, pa.string())))
            return pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "count_log", "model_log", "rare"])

        return apply

    path = work_dir(spark, "language-model")
    scored = docs.select(F.col(key), text_udf(make, SCORES, PART)(F.col(text)).alias("found"))
    scored.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), "found.*").write.parquet(path)
    scored = spark.read.parquet(path)
    rare = scored.select("row", F.explode("rare").alias("rare_word")).join(counts, F.col("rare_word") == F.col("word"), "left")
    sums = rare.groupBy(F.col("row").alias("of")).agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("rare_log"), F.count("n").alias("rare_known"))
    joined = scored.join(sums, F.col("row") == F.col("of"), "left").na.fill(0, ["rare_log", "rare_known"])
    base = F.col("count_log") + F.col("rare_log") - F.col("n_tokens") * float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return joined.select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        base.alias("base_score"), (F.col("model_log") + F.col("rare_log")).alias("score"),
    )
