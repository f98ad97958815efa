"""A compressed full-text index of word sequences: backward search over the
Burrows-Wheeler transform, held in a wavelet matrix of packed bits."""

from __future__ import annotations

import numpy as np

from contrail.llm.bits import PackedBits


class FMIndex:
    """Index of ``text``, non-negative integers, for patterns of fewer than
    ``depth`` symbols, a power of two; suffixes are only sorted that deep."""

    def __init__(self, text: np.ndarray, depth: int = 32):
        n = len(text)
        rank, step = text.astype(np.int64), 1
        while step <= depth // 2:
            after = np.zeros(n, np.int64)
            after[:-step] = rank[step:] + 1
            pair = rank * (int(after.max(initial=0)) + 1) + after
            rank = np.unique(pair, return_inverse=True)[1]
            step *= 2
        order = np.argsort(rank, kind="stable")
        last = text[order - 1]
        self.levels = []
        self.depth_bits = max(1, int(text.max(initial=0)).bit_length())
        for level in reversed(range(self.depth_bits)):
            one = (last >> level & 1).astype(bool)
            self.levels.append((level, PackedBits(one)))
            last = np.concatenate([last[~one], last[one]])
        symbols = np.arange(int(text.max(initial=0)) + 1)
        counts = np.bincount(text, minlength=len(symbols))
        # What turns a position below all levels into one among the sorted suffixes.
        self.shift = np.cumsum(counts) - counts - self._descend(symbols, np.zeros(len(symbols), np.int64))
        self.size = n

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> level & 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Bounds of the intervals after putting ``symbol`` before each match."""
        return self.shift[symbol] + self._descend(symbol, at)

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals [low, high) of the rows of ``patterns``."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size, np.int64)
        for column in reversed(range(patterns.shape[1])):
            low, high = self.extend(patterns[:, column], low), self.extend(patterns[:, column], high)
        return low, high
