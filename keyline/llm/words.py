"""Vectorised words: 64-bit hashes of the words of many texts at once, without Python strings.

A word is a run of characters other than space and tab to carriage
return.  A text's bytes become random 64-bit codes weighted by powers of an
odd number; the difference of two running sums, moved back by the word's
start, depends on the word alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15 | 1
U64 = np.uint64


def byte_codes(fold: bool) -> np.ndarray:
    codes = np.random.Generator(np.random.PCG64(20)).integers(1, 2**64 - 1, 256, dtype=U64)
    if fold:
        codes[65:91] = codes[97:123]
    return codes


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all of them."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of a slice of texts: hashes in order, and where each text's words begin."""

    hashes: np.ndarray
    first: np.ndarray  # per text, plus the end
    starts: np.ndarray  # byte positions in ``data``
    ends: np.ndarray
    data: np.ndarray
    running: np.ndarray
    back: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hash_span(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges, such as word prefixes or endings."""
        return mix((self.running[ends] - self.running[starts]) * self.back[starts])


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each begins, plus the end; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def hashed_words(column: pa.Array, fold: bool = True) -> Words:
    """The words of every text; with ``fold``, A to Z count as a to z."""
    data, offsets = texts_of(column)
    n = len(data)
    space = SPACE[data]
    before, after = np.ones(n + 1, bool), np.ones(n + 1, bool)
    before[1:] = space
    before[offsets] = True
    after[:n] = space
    after[offsets] = True
    starts = np.flatnonzero(~space & before[:n])
    ends = np.flatnonzero(~space & after[1:]) + 1
    running = np.zeros(n + 1, U64)
    np.cumsum(byte_codes(fold)[data] * powers(BASE, n), out=running[1:])
    back = powers(pow(BASE, -1, 2**64), n + 1)
    hashes = mix((running[ends] - running[starts]) * back[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, running, back)
