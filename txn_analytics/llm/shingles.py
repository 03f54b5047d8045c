"""Word hashes and shingle sets of texts, computed for many texts at once."""

from __future__ import annotations

from functools import cache

import numpy as np

from txn_analytics.llm.flat import flatten, mix

BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@cache
def _codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all whitespace-separated words in order, and each text's first word (and the end)."""
    data, begins = flatten(texts)
    space = is_space(data)
    before = np.concatenate(([True], space[:-1]))
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(space & ~before)
    size = 1 << int(len(data)).bit_length()
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_codes()[data] * _powers(BASE, size)[: len(data)], dtype=np.uint64)))
    hashes = (sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), size)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.append(np.searchsorted(starts, begins), len(starts))


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` hashes from each place; the last n - 1 places have none."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + hashes[i : i + len(total)]
    return mix(total)


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``n`` words; a shorter text is one shingle, one without words none."""
    return np.unique(rolling(hashes, min(n, len(hashes)))) if len(hashes) else np.zeros(0, np.uint64)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the word sequence from each start to its end."""
    size = 1 << int(len(hashes) + 1).bit_length()
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(BASE, size)[: len(hashes)], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), size)[starts] + (ends - starts).astype(np.uint64))
