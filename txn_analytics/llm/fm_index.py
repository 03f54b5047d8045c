"""Compressed full-text index over sequences of symbols.

The Burrows-Wheeler transform of a text is kept in a wavelet matrix: one packed
bit vector per bit of the symbols, with running counts every 64 places. Backward
search narrows, symbol by symbol from the right, the range of suffixes that begin
with a pattern; the size of the range is the number of occurrences. All queries
of a batch advance together.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate((packed, np.zeros(8 + -len(packed) % 8, np.uint8))).view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64))).astype(np.int32)

    def rank(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    """Index of ``text``, whose symbols are below ``symbols``; patterns may have up to ``longest`` symbols."""

    def __init__(self, text: np.ndarray, symbols: int, longest: int) -> None:
        n = len(text)
        rank, width = text.astype(np.int64), 1
        while width <= longest:  # prefix doubling: ranks by the first ``width`` symbols
            after = np.concatenate((rank[width:] + 1, np.zeros(min(width, n), np.int64)))
            rank = np.unique(rank * (int(after.max()) + 1) + after, return_inverse=True)[1]
            width *= 2
        last = text[np.argsort(rank, kind="stable") - 1]
        self.length = n
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))))
        self.levels: list[tuple[int, int, BitVector]] = []
        self.origin = np.zeros(symbols, np.int64)
        for shift in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            bits = (last >> shift) & 1
            zeros = n - int(bits.sum())
            self.levels.append((shift, zeros, BitVector(bits)))
            last = np.concatenate((last[bits == 0], last[bits == 1]))
        # Where each symbol's block begins in the lowest level.
        present, begins = np.unique(last, return_index=True)
        self.origin[present] = begins

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [low, high) of patterns after one more symbol on their left."""
        places = np.concatenate((low, high))
        both = np.concatenate((symbol, symbol))
        for shift, zeros, bits in self.levels:
            ones = bits.rank(places)
            places = np.where((both >> shift) & 1, zeros + ones, places - ones)
        places += self.first[both] - self.origin[both]
        return places[: len(low)], places[len(low) :]


def repeated_windows(index: FMIndex, text: np.ndarray, begins: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """For each segment of ``text``, a bit per window start that tells whether the window occurs twice in the index.

    From each end the match is extended leftwards while it occurs at least twice.
    That gives the longest repeated stretch with this end; all windows inside it
    are repeated, and the search goes on with the next end that could hold another.
    """
    found = np.zeros(len(begins), np.uint64)
    lane = np.flatnonzero(lengths >= window)
    end = lengths[lane].astype(np.int64)
    left, low, high = end.copy(), np.zeros(len(lane), np.int64), np.full(len(lane), index.length, np.int64)
    ones = lambda n: (np.uint64(1) << n.astype(np.uint64)) - np.uint64(1)
    while len(lane):
        new_low, new_high = index.extend(text[begins[lane] + left - 1], low, high)
        goes_on = new_high - new_low >= 2
        left, low, high = left - goes_on, np.where(goes_on, new_low, low), np.where(goes_on, new_high, high)
        stops = ~goes_on | (left == 0)
        if not stops.any():
            continue
        hit = stops & (end - left >= window)
        found[lane[hit]] |= ones(end[hit] - window + 1) & ~ones(left[hit])
        next_end = np.minimum(end - 1, left - 1 + window)
        end = np.where(stops, next_end, end)
        left, low, high = np.where(stops, end, left), np.where(stops, 0, low), np.where(stops, index.length, high)
        alive = ~stops | (end >= window)
        lane, end, left, low, high = lane[alive], end[alive], left[alive], low[alive], high[alive]
    return found
