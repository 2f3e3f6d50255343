"""Best label sequences and label probabilities of many sequences at once.

Sequences lie one after the other in flat arrays. All are walked in step: step t handles
element t of every sequence that is that long, the longest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class Steps:
    """Positions of element t of all sequences longer than t."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        self.first = (np.cumsum(lengths) - lengths)[order]
        sizes = lengths[order]
        self.longest = int(sizes[0]) if len(sizes) else 0
        self.running = np.searchsorted(-sizes, -np.arange(self.longest), side="left")

    def forward(self) -> Iterator[tuple[int, int, np.ndarray]]:
        for t in range(self.longest):
            n = int(self.running[t])
            yield t, n, self.first[:n] + t

    def backward(self) -> Iterator[tuple[int, int, np.ndarray]]:
        for t in range(self.longest - 1, -1, -1):
            n = int(self.running[t])
            yield t, n, self.first[:n] + t


def viterbi(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The label of every element on the best path of its sequence.

    ``scores`` has a row per element and a column per label, ``moves[a, b]`` is the score of
    label b after a. Ties go to the first label.
    """
    steps = Steps(lengths)
    labels = np.zeros(len(scores), np.int64)
    if not steps.longest:
        return labels
    came = np.zeros(scores.shape, np.uint8)
    best = scores[steps.first]
    for t, n, at in steps.forward():
        if t:
            paths = best[:n, :, None] + moves
            came[at] = paths.argmax(axis=1)
            best[:n] = paths.max(axis=1) + scores[at]
    label = best.argmax(axis=1)
    for _, n, at in steps.backward():
        labels[at] = label[:n]
        label[:n] = came[at, label[:n]]
    return labels


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every element, and expected counts of each move, in a linear chain."""
    steps, size = Steps(lengths), scores.shape[1]
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    counts = np.zeros((size, size))
    for t, n, at in steps.forward():
        ahead[at] = scores[at] if not t else scores[at] + np.logaddexp.reduce(ahead[at - 1][:, :, None] + moves, axis=1)
    for t, n, at in steps.backward():
        going = int(steps.running[t + 1]) if t + 1 < steps.longest else 0
        now, after = at[:going], at[:going] + 1
        behind[now] = np.logaddexp.reduce(moves + (scores[after] + behind[after])[:, None, :], axis=2)
        if going:
            pairs = ahead[now][:, :, None] + moves + (scores[after] + behind[after])[:, None, :]
            total = np.logaddexp.reduce(pairs.reshape(going, -1), axis=1)
            counts += np.exp(pairs - total[:, None, None]).sum(axis=0)
    both = ahead + behind
    return np.exp(both - np.logaddexp.reduce(both, axis=1, keepdims=True)) if len(both) else both, counts
