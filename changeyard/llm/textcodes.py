"""Whole columns of texts as numpy arrays of bytes, words and rolling digests.

Python's cost per word would dominate every operator that looks at all words of
a corpus, so texts are handled as one flat array of UTF-8 bytes per block of
documents. A block is a few hundred kilobytes (or one longer document), which
bounds the memory of a task whatever the size of its partition.

Digests are polynomials over the symbols, modulo 2**64, each finished by a bit
mixer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks: first row, last row + 1, bytes, byte offsets of the rows.

    A null counts as an empty text.
    """
    texts = pc.fill_null(column, "").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last, flat[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def up(base: int) -> np.ndarray:
        out = np.full(1 << bits, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return up(_BASE), up(pow(_BASE, -1, 2**64))


class Rolling:
    """Digests of any stretch of a sequence of numbers."""

    def __init__(self, codes: np.ndarray):
        power, self._inverse = _powers(max(20, int(len(codes)).bit_length()))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[: len(codes)], out=self._sums[1:])

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Digest of the codes from each start up to its end; lengths tell stretches apart."""
        return mixed(self.raw(starts, ends) + (ends - starts).astype(np.uint64))

    def grams(self, size: int) -> np.ndarray:
        """Digest of every stretch of ``size`` codes, by start."""
        n = len(self._sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mixed((self._sums[size:] - self._sums[:n]) * self._inverse[:n] + np.uint64(size))


def is_space(data: np.ndarray) -> np.ndarray:
    """Where words end: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other letters stay."""
    return data + (data - np.uint8(65) < 26) * np.uint8(32)


class Words:
    """The words of a block: byte positions, digests, and each document's range of words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = ~is_space(data)
        edge = np.ones(len(data) + 1, bool)  # before each byte: a space, or a document's first or last byte
        edge[1:] = ~inside
        edge[offsets] = True
        self.starts = np.flatnonzero(inside & edge[:-1])
        edge[:-1] = ~inside
        edge[offsets] = True
        self.ends = np.flatnonzero(inside & edge[1:]) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.digests = Rolling(data).digests(self.starts, self.ends)


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's bigint."""
    return x.view(np.int64)
