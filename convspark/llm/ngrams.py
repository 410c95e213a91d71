"""Hashed sets of word n-grams, computed from the bytes of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from convspark.llm.text import slices, utf8_buffer

BLOCK_BYTES = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit number over all others (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, A-Z as a-z; which bytes part words."""
    low = np.arange(256)
    low[65:91] += 32
    gap = np.zeros(256, bool)
    gap[[9, 10, 11, 12, 13, 32]] = True
    return _mix(low.astype(np.uint64) + _ODD), gap


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    odd = 0xD1342543DE82EF95
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(count, b, np.uint64)]))
                 for b in (odd, pow(odd, -1, 1 << 64)))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the number of words before each text."""
    value, gap = _tables()
    inside = np.concatenate([[False], ~gap[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    after = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    up, down = _powers(max(len(data), BLOCK_BYTES))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(value[data] * up[:len(data)])])
    return _mix((sums[after] - sums[first]) * down[first] + (after - first).astype(np.uint64)), \
        np.searchsorted(first, offsets)


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Of each text the sorted 64-bit hashes of its different n-grams of words.

    Words are what white space (space and 0x09 to 0x0D) parts, with A-Z in lower
    case. A text of fewer than ``n`` words has one n-gram, the whole; one
    without words, or null, has none.
    """
    data, offsets = utf8_buffer(texts)
    for a, b in slices(offsets, BLOCK_BYTES):
        words, starts = _words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        last = np.repeat(starts[1:], np.diff(starts))
        padded = np.concatenate([words, np.zeros(n, np.uint64)])
        at, grams = np.arange(len(words)), np.zeros(len(words), np.uint64)
        for i in range(n):
            grams = _mix(grams * _ODD + np.where(at + i < last, padded[i:i + len(words)], 0))
        for s, e in zip(starts[:-1], starts[1:]):
            yield np.unique(grams[s:max(e - n + 1, min(s + 1, e))])
