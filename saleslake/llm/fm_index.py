"""A compressed full-text index over words: the Burrows-Wheeler transform in a wavelet matrix.

Backward search follows many patterns at once, as arrays.  Suffixes are sorted
by their first ``context`` words only, which is all that patterns of up to that
length need.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector with the number of ones before any place: a count for every 64 bits and a population count within."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = (np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)).astype(np.int32)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones in front of each place."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FmIndex:
    """Finds runs of symbols in ``text``, which ends with a 0 that no pattern holds; ``order`` is its suffix array."""

    def __init__(self, text: np.ndarray, context: int):
        rank, reach = text.astype(np.int64), 1
        while reach < context:
            following = np.zeros_like(rank)
            following[:-reach] = rank[reach:] + 1
            rank = np.unique(rank * (int(rank.max(initial=0)) + 2) + following, return_inverse=True)[1]
            reach *= 2
        self.order = np.argsort(rank, kind="stable")
        symbols = text[self.order - 1].astype(np.int64)
        size = int(text.max(initial=0)) + 1
        self.levels: list[Bits] = []
        for level in reversed(range(max(1, (size - 1).bit_length()))):
            ones = (symbols >> level & 1).astype(bool)
            self.levels.append(Bits(ones))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        starts = np.searchsorted(text[self.order], np.arange(size))
        self.offset = np.zeros(size, np.int64)
        self.offset = starts - self._through(np.arange(size), np.zeros(size, np.int64))

    def _through(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow places of the transform down the matrix along each symbol's bits."""
        for level, bits in zip(reversed(range(len(self.levels))), self.levels):
            ones = bits.ones(at)
            at = np.where(symbols >> level & 1, bits.zeros + ones, at - ones)
        return at

    def step(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put a symbol before each pattern: its range of suffixes from that of the pattern."""
        shift = self.offset[symbols]
        return self._through(symbols, low) + shift, self._through(symbols, high) + shift

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges in ``order`` of the suffixes that begin with each row of ``patterns``."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.order), np.int64)
        for column in patterns.T[::-1]:
            low, high = self.step(column.astype(np.int64), low, high)
        return low, high
