"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a longest run of characters other than space and the controls U+0009 to U+000D.  All
texts of a slice are hashed together: a keyed polynomial over the bytes gives every word its hash
from two prefix sums, wherever the word stands.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_SEGMENT = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 3
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the whole result."""
    h = h ^ (h >> U64(32))
    h = h * U64(0xD6E8FEB86659FD93)
    h = h ^ (h >> U64(32))
    h = h * U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


@lru_cache(maxsize=16)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % 2**64, U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=4)
def _byte_keys(lower: bool) -> np.ndarray:
    keys = mix(np.arange(1, 257, dtype=U64) * U64(0xA24BAED4963EE407))
    if lower:
        keys[65:91] = keys[97:123]
    return keys


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               base: int = _BASE) -> np.ndarray:
    """The hash of ``values[start:end]`` for each pair of ``starts`` and ``ends``."""
    out = np.empty(len(starts), U64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        stop = max(int(np.searchsorted(ends, first + _SEGMENT, "right")), at + 1)
        last = int(ends[stop - 1])
        size = max(_SEGMENT, 1 << (last - first).bit_length())
        sums = np.zeros(last - first + 1, U64)
        np.cumsum(values[first:last] * _powers(base, size)[: last - first], out=sums[1:])
        s, e = starts[at:stop] - first, ends[at:stop] - first
        out[at:stop] = (sums[e] - sums[s]) * _powers(pow(base, -1, 2**64), size)[s]
        at = stop
    return mix(out)


@dataclass
class Words:
    """Words of a slice of texts; those of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Split and hash the words of ``texts``; a null text has none.

    ``lower`` makes A-Z equal to a-z.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.binary_join_element_wise(texts, *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    offsets = offsets - offsets[0]
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACES[data]
    turns = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = turns[::2], turns[1::2]
    keys = _byte_keys(lower)
    hashes = np.empty(len(starts), U64)
    for at in range(0, len(starts), _SEGMENT // 8):
        s, e = starts[at: at + _SEGMENT // 8], ends[at: at + _SEGMENT // 8]
        hashes[at: at + len(s)] = run_hashes(keys[data[s[0]: e[-1]]], s - s[0], e - s[0])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and each text's bounds among them.

    A text with fewer words, but at least one, has its whole word sequence as its one shingle.
    """
    counts = words.counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    first = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], n)
    short = np.repeat(counts < size, n)
    out = np.zeros(len(first), U64)
    padded = np.concatenate([words.hashes, np.zeros(size, U64)])
    left = np.repeat(counts, n)
    for k in range(size):
        part = mix(padded[first + k] + U64(k + 1))
        if short.any():
            part[short & (left <= k)] = 0
        out = (out ^ part) * U64(0x9FB21C651E98DF25)
    return mix(out), bounds
