"""Pairs of near bit strings in sorted groups, found by bit-sliced comparison.

The bit strings of many rows are stored as planes: plane b holds bit b of every row, 64 rows
to a machine word. One exclusive-or of a plane with itself, moved by d rows, tells for all
rows at once where bit b of row i and row i + d differ. Carry-save counters, vertical as
well, add these up over the planes, and a word is given up as soon as all its pairs differ
in more bits than allowed.
"""

from __future__ import annotations

import numpy as np

#: Planes between two looks at which words can be given up.
STRIDE = 8


def bit_planes(bits: np.ndarray) -> np.ndarray:
    """Planes of ``bits`` (rows x bytes, uint8), padded with an empty word."""
    rows = bits.shape[0]
    padded = np.zeros((bits.shape[1] * 8, -(-rows // 64) * 8 + 8), np.uint8)
    packed = np.packbits(np.unpackbits(bits, axis=1).T, axis=1, bitorder="little")
    padded[:, : packed.shape[1]] = packed
    return padded.view(np.uint64)


def near_pairs(planes: np.ndarray, wanted: np.ndarray, shift: int, radius: int) -> np.ndarray:
    """Rows i, of those ``wanted`` (boolean), that differ from row i + ``shift`` in at most ``radius`` bits."""
    mask = np.zeros(planes.shape[1] * 8, np.uint8)
    packed = np.packbits(wanted, bitorder="little")
    mask[: len(packed)] = packed
    near = mask.view(np.uint64)
    at = np.flatnonzero(near)
    near = near[at]
    size, (skip, move) = radius.bit_length(), divmod(shift, 64)
    # The counters start so high that they overflow with the first bit beyond the radius.
    start = (1 << size) - 1 - radius
    counters = [np.full(len(at), -(start >> k & 1), np.int64).view(np.uint64) for k in range(size)]
    last = planes.shape[1] - 1
    low, high = np.uint64(move), np.uint64(64 - move)
    for b, plane in enumerate(planes):
        other = plane[np.minimum(at + skip, last)]
        if move:
            other = other >> low | plane[np.minimum(at + skip + 1, last)] << high
        carry = plane[at] ^ other
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        near = near & ~carry
        if b % STRIDE == STRIDE - 1 and not near.all():
            keep = near != 0
            at, near, counters = at[keep], near[keep], [x[keep] for x in counters]
            if not len(at):
                return at
    hits = np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
    return (at[:, None] * 64 + np.arange(64))[hits]


def linked_rows(groups: np.ndarray, bits: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row that it is linked with, directly or over others of its group.

    ``groups`` holds equal values side by side. Two rows of a group are linked if they differ
    in at most ``radius`` bits. The result has one row number per row, never one per pair.
    """
    rows = len(groups)
    root = np.arange(rows)
    if rows < 2:
        return root
    planes = bit_planes(bits)
    start = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[start, rows])
    left = np.repeat(start + sizes, sizes) - np.arange(rows)  # rows from here to the group's end
    unsettled = np.ones(rows, bool)  # of groups that aren't one component yet

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for shift in range(1, int(sizes.max())):
        wanted = (left > shift) & unsettled
        if not wanted.any():
            break
        hits = near_pairs(planes, wanted, shift, radius)
        hits = hits[root[hits] != root[hits + shift]]
        if len(hits):
            for i in hits.tolist():
                a, b = find(i), find(i + shift)
                root[max(a, b)] = min(a, b)
            while (root != (above := root[root])).any():
                root = above
            unsettled = np.repeat(np.add.reduceat(root == np.arange(rows), start) > 1, sizes)
    return root
