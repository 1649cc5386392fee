"""Texts of an Arrow column as flat numpy arrays: words, lines and hashes of any byte range.

Tasks read texts in Arrow batches. Here a batch becomes one byte array, cut into
blocks of whole documents, so that a few array operations handle thousands of
texts at once while memory stays bounded by the block and the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of a 64-bit number, computed once and extended on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if n > len(self.values):
            factors = np.full(max(n, 2 * len(self.values)), self.base)
            factors[0] = 1
            self.values = np.multiply.accumulate(factors)
        return self.values[:n]


_UP, _DOWN = _Powers(MULTIPLIER), _Powers(INVERSE)


class RangeHash:
    """64-bit hashes of ranges ``[start, end)`` of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _UP.upto(len(values)), out=self.sums[1:])
        self.down = _DOWN.upto(len(values) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self.sums[end] - self.sums[start]) * self.down[start]
        return mix(raw + (end - start).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


@dataclass
class Block:
    """Whole texts ``first`` to ``last`` (exclusive) of a batch. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def texts(self) -> int:
        return self.last - self.first

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        sums = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=sums[1:])
        return np.diff(sums[self.offsets])

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def words(self, between: np.ndarray = SPACE, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all runs of bytes that are not ``between`` words. Runs cross neither texts nor ``cuts``."""
        solid = np.zeros(len(self.data) + 2, bool)
        np.logical_not(between[self.data], out=solid[1:-1])
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        if cuts is not None:
            edge[cuts] = True
        starts = np.flatnonzero(solid[1:] & (edge | ~solid[:-1]))
        ends = np.flatnonzero(solid[:-1] & (edge | ~solid[1:]))
        return starts, ends


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of about ``size`` bytes, one text at least. A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def runs_of(group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of ``size`` neighbours with the same owner, and those owners. ``group`` is sorted."""
    if len(group) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(group[: len(group) - size + 1] == group[size - 1 :])
    return starts, group[starts]


def in_text(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes ^ mix(owners.astype(np.uint64) + np.uint64(1)))
