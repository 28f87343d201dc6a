"""Words, lines and their hashes for whole Arrow batches of texts, without a Python loop over words.

A word is a maximal run of characters other than space and U+0009 to U+000D.
All texts of a block lie in one byte buffer; words and lines are found there
with array operations. The 64-bit hash of a run of bytes b0 b1 ... is
sum(TABLE[bi] * BASE**i) mod 2**64, mixed afterwards. It comes from a running
sum over the buffer, so every run costs the same whatever its length. Equal
runs always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Each byte with A to Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
TABLE = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BITS = 64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i mod 2**64 for i below `size`."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << BITS)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class Block:
    """Consecutive texts of a batch in one byte buffer; text i is data[bounds[i]:bounds[i + 1]]."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        self.data, self.bounds = data, bounds
        self.space = SPACE[data]
        self._sums: np.ndarray | None = None

    def runs(self, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and first run of each text, for maximal runs of bytes where `apart` is false."""
        first = ~apart
        last = first.copy()
        inner = self.bounds[(self.bounds > 0) & (self.bounds < len(apart))]
        at_start, at_end = first[inner], last[inner - 1]
        first[1:] &= apart[:-1]
        last[:-1] &= apart[1:]
        first[inner] = at_start
        last[inner - 1] = at_end
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.runs(self.space)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each data[start:end]."""
        size = BLOCK_BYTES
        while size < len(self.data) + 1:
            size *= 2
        power, inverse = _powers(size)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(TABLE[self.data] * power[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return tally(flags, self.bounds)


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and the bounds of each text among them."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, _, block in blocks(texts):
        starts, ends, first = block.words()
        hashes.append(block.hashes(starts, ends))
        counts.append(np.diff(first))
    return np.concatenate(hashes), np.concatenate(counts).cumsum()


def tally(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]]."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


def phrases(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each `length` consecutive word hashes; entry i covers words i to i + length - 1."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total *= np.uint64(BASE)
        total += words[i : i + n]
    return mix(total)


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Block]]:
    """(first row, row after the last, block) over a column of texts, a null counting as empty.

    A block holds about `size` bytes, or one longer text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    _, places, data = texts.buffers()
    ends = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, stop, Block(whole[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop
