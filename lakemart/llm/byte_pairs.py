"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by a split pattern; every piece is encoded by itself. A token sequence is the
one that merging by rank yields exactly if merging leaves every two neighbours of it apart.
So a piece needs no merge loop: the longest vocabulary entry at a position is tried first,
then the shorter ones, and the encoder steps back where nothing fits. Positions found
hopeless are marked, which keeps the work linear in the length of the piece, also for one
of a million characters. Vocabulary entries are found by an Aho-Corasick automaton over
the bytes, written as Latin-1 characters.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.text import text_udf, with_members

#: How texts are cut for the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids a worker remembers (some 150 bytes each), and the longest of them in characters.
REMEMBERED, REMEMBERED_CHARS = 150_000, 40
#: Checked neighbours and shortened tokens that it remembers (some 200 bytes each).
PAIRS, SHORTENED = 1 << 17, 1 << 15


class BytePairEncoder(dict):
    """Maps each piece of text to its token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__()
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.cut = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token.decode("latin-1"), token)
        self.automaton.make_automaton()
        self.fits = lru_cache(PAIRS)(self._fits)
        self.shorter = lru_cache(SHORTENED)(self._shorter)

    def merged(self, data: bytes) -> list[bytes]:
        """The tokens of a short byte string by its definition: join the lowest-ranked pair, leftmost first."""
        rank, none = self.ranks.get, len(self.ranks) + 1
        found = [data[i : i + 1] for i in range(len(data))]
        ranks = [rank(a + b, none) for a, b in zip(found, found[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            found[at : at + 2] = [found[at] + found[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(found[at - 1] + found[at], none)
            if at < len(ranks):
                ranks[at] = rank(found[at] + found[at + 1], none)
        return found

    def _fits(self, before: bytes, token: bytes) -> bool:
        """Whether merging keeps ``token`` whole and apart from the token before it (empty: none)."""
        return self.merged(before + token) == ([before, token] if before else [token])

    def _shorter(self, token: bytes) -> bytes:
        """The longest vocabulary entry that is a proper prefix (empty: none)."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), b"")

    def piece_ids(self, piece: str) -> list[int]:
        data = piece.encode()
        if data in self.ranks:
            return [self.ranks[data]]
        fits, ranks, matches = self.fits, self.ranks, self.automaton.iter_long
        text, found, before, at = data.decode("latin-1"), [], b"", 0
        hopeless = bytearray(len(data) + 1)
        token = next(matches(text))[1]
        while True:
            end = at + len(token)
            if not hopeless[end] and fits(before, token):
                found.append(token)
                if end == len(data):
                    return [ranks[x] for x in found]
                before, at = token, end
                token = next(matches(text, at))[1]
                continue
            token = self.shorter(token)
            while not token:
                hopeless[at] = 1
                token = self.shorter(found.pop())
                at -= len(before)
                before = found[-1] if found else b""

    def __missing__(self, piece: str) -> bytes:
        packed = packed_ids(self.piece_ids(piece))
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.cut(text or "")))


def packed_ids(ids: list[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


class BytePairDecoder(dict):
    """The bytes of each token id."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        super().__init__((int(rank), base64.b64decode(token)) for token, rank in pairs)

    def decode(self, packed: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, array("I", packed or b"")))


@lru_cache(1)
def _decoder(rank_lines: bytes) -> BytePairDecoder:
    return BytePairDecoder(rank_lines)


@lru_cache(1)
def _encoder(rank_lines: bytes, pattern: str) -> BytePairEncoder:
    """One encoder per worker process and vocabulary."""
    return BytePairEncoder(rank_lines, pattern)


def encode(docs: DataFrame, rank_file: str, text: str = "text", to: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of every whole text as packed little-endian unsigned 32-bit integers.

    ``rank_file`` is a file of the driver with one base64 token and its rank a line. A null or
    empty text has no ids (an empty value). A column named like ``to`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def make():
        encoder = _encoder(ranks.value, pattern)
        return lambda texts: pa.array([encoder.encode(x) for x in texts], pa.binary())

    return docs.withColumn(to, text_udf(make, "binary")(F.col(text)))


def decode(encoded: DataFrame, rank_file: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give no bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def make():
        decoder = _decoder(ranks.value)
        return lambda rows: pa.array([decoder.decode(x) for x in rows], pa.binary())

    return encoded.withColumn(to, text_udf(make, "binary")(F.col(ids)))


def round_trip(docs: DataFrame, rank_file: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids`` as :func:`encode` does, and ``decoded`` as :func:`decode` does from these.

    Both happen in one step, so a task needs one Python worker, not two. Columns of these names
    are replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def make():
        encoder, decoder = _encoder(ranks.value, pattern), _decoder(ranks.value)

        def apply(texts: list[str | None]) -> pa.Array:
            ids = [encoder.encode(x) for x in texts]
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(decoder.decode, ids), pa.binary())], ["token_ids", "decoded"])

        return apply

    return with_members(docs, text_udf(make, "struct<token_ids: binary, decoded: binary>")(F.col(text)), ["token_ids", "decoded"])
