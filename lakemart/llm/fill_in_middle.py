"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut at two token ends into prefix, middle and suffix, which are written with marks
between them. To find the cuts, texts are split into chunks where a rolling hash of the
last bytes says so, hence at the same places wherever a passage occurs. What a chunk adds (word
ends, characters, whether it begins and ends within a word) is remembered by its content, so
passages that many documents share are read once by a worker. Sums over the chunks tell in which
chunk a cut lies, and only this chunk is read for it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakemart.llm.text import parts

#: Bytes that the rolling hash covers, and its bits that are zero at the end of a chunk (512 bytes on average).
WINDOW, ZEROS = 32, 9
#: Bytes hashed at a time, bytes of chunks that a worker remembers, and the longest such chunk.
BLOCK, REMEMBERED, LONGEST = 1 << 18, 32_000_000, 8_192
#: What stands before prefix, suffix and middle. Texts that hold one of them stay as they are.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

GEAR = np.random.default_rng(17).integers(0, 1 << 32, 256, np.uint32)
GAPS = frozenset(b" \t\n\v\f\r")
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
INNER_BYTES = bytes(range(0x80, 0xC0))  # all but the first byte of a UTF-8 character


def chunk_ends(data: bytes) -> np.ndarray:
    """Places after which the rolling hash ends a chunk; runs of such places give only the first."""
    found = []
    for start in range(0, len(data), BLOCK):
        first = max(0, start - WINDOW)
        total = GEAR[np.frombuffer(data, np.uint8, min(len(data), start + BLOCK) - first, first)]
        reach = 1
        while reach < WINDOW:  # sums over twice as many bytes each time
            total[reach:] += total[:-reach] << np.uint32(reach)
            reach *= 2
        ends = total >> np.uint32(32 - ZEROS) == 0
        ends[1:] &= ~ends[:-1]
        found.append(np.flatnonzero(ends[start - first :]) + start + 1)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def characters(data: bytes) -> int:
    return len(data.translate(None, INNER_BYTES))


class ChunkCache(dict):
    """By content: word ends inside a chunk, its characters, and whether it begins and ends within a word."""

    held = 0

    def __missing__(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        last = chunk[-1] not in GAPS
        found = len(chunk.split()) - last, characters(chunk), chunk[0] not in GAPS, last
        if len(chunk) <= LONGEST:
            self.held += len(chunk) + 200
            if self.held > REMEMBERED:
                self.clear()
                self.held = 0
            self[chunk] = found
        return found


def locate(data: bytes, edges: list[int], cache: ChunkCache, draws: tuple[int, int]) -> tuple[int, int, int]:
    """Number of tokens, and characters before the ends of the two tokens that the draws choose, the nearer first.

    ``edges`` are the borders of the chunks, those of the text included.
    """
    if not data:
        return 0, 0, 0
    chunks = [cache[data[a:b]] for a, b in zip(edges, edges[1:])]
    ended, before, total, chars, within = [], [], 0, 0, False
    for ends, size, begins, ends_within in chunks:
        total += within and not begins
        ended.append(total)  # words that end up to this chunk's start
        before.append(chars)
        total, chars, within = total + ends, chars + size, ends_within
    tokens = total + 1  # the last word, or the gap after it

    def place(token: int) -> int:
        if token in (0, tokens):
            return chars if token else 0
        at = bisect_left(ended, token) - 1
        inside = token - ended[at]
        if inside > chunks[at][0]:
            return before[at] + chunks[at][1]
        chunk = data[edges[at] : edges[at + 1]]
        return before[at] + characters(chunk[: next(islice(WORD.finditer(chunk), inside - 1, None)).end()])

    first, second = sorted(x % (tokens + 1) for x in draws)
    return tokens, place(first), place(second)


def cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Tokens of each text (binary), and the characters before its two cuts, chosen by two drawn numbers."""
    cache = ChunkCache()
    for texts, *draws in batches:
        drawn, found = zip(*(x.to_pylist() for x in draws)), []
        for some in parts([texts]):
            data = b"".join(some)
            ends = chunk_ends(data)
            stops = np.cumsum([len(x) for x in some])
            starts = np.r_[0, stops[:-1]]
            # The first bytes of a text have no full window before them: no chunk ends there.
            inner = zip(np.searchsorted(ends, starts + WINDOW), np.searchsorted(ends, stops))
            for text, start, (a, b) in zip(some, starts, inner):
                found.append(locate(text, [0, *(ends[a:b] - start).tolist(), len(text)], cache, next(drawn)))
        yield pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)] or [pa.array([], pa.int64())] * 3, ["n", "first", "second"])


def rearrange(docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42, key: str = "doc_id", text: str = "text", to: str = "rearranged") -> DataFrame:
    """Add a struct ``(n, form, prefix_chars, middle_chars, output)`` for every whole text.

    ``n`` counts its tokens: words with the space before them, and space at the end. ``share``
    percent of the texts are rearranged, of these ``suffix_first`` percent as ``spm`` (suffix, prefix,
    middle), the others as ``psm``. The rest is ``plain``: ``output`` is the text, and the numbers of
    characters are null; so are empty texts and those that hold a mark. A null text is an
    empty one. The draws depend on seed and key alone; a null key counts as empty. A column
    named like ``to`` is replaced.
    """
    given = F.struct(*[F.col(c) for c in docs.columns]).alias("given")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    rows = docs.select(given, F.coalesce(F.col(text), F.lit("")).alias("whole"), digest.alias("digest"))
    cut = arrow_udf(cuts, "struct<n: bigint, first: bigint, second: bigint>")
    draw = lambda k: F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("bigint")
    rows = rows.select("given", "whole", cut(F.col("whole").cast("binary"), draw(0), draw(1)).alias("cut"), draw(2).alias("taken"), draw(3).alias("turned"))
    plain = (F.col("whole") == "") | F.col("whole").rlike(f"{PREFIX}|{SUFFIX}|{MIDDLE}") | (F.col("taken") % 100 >= share)
    form = F.when(plain, "plain").when(F.col("turned") % 100 < suffix_first, "spm").otherwise("psm")
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.substr("whole", F.lit(1), first)
    middle, suffix = F.substr("whole", first + 1, second - first), F.substr("whole", second + 1)
    mark = dict(zip("psm", map(F.lit, (PREFIX, SUFFIX, MIDDLE))))
    output = (
        F.when(F.col("form") == "plain", F.col("whole"))
        .when(F.col("form") == "spm", F.concat(mark["s"], suffix, mark["p"], prefix, mark["m"], middle))
        .otherwise(F.concat(mark["p"], prefix, mark["s"], suffix, mark["m"], middle))
    )
    chars = lambda x: F.when(F.col("form") != "plain", x)
    result = F.struct(
        F.col("cut.n").alias("n"), "form", chars(F.col("cut.first")).alias("prefix_chars"),
        chars(F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output"),
    )
    kept = [F.col("given")[c].alias(c) for c in docs.columns if c != to]
    return rows.withColumn("form", form).select(*kept, result.alias(to))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "plain", output).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.concat(part[1], part[3], part[2]))
