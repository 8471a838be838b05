"""A full-text index over word numbers that counts and locates phrases."""

from __future__ import annotations

import numpy as np

SAMPLE = 8  # every eighth suffix position is stored


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``codes`` in sorted order, by prefix doubling.
    Each round sorts only the suffixes that are still tied."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    rank = np.empty(n, np.int64)
    places = np.arange(n)
    new = np.ones(n, bool)
    new[1:] = codes[order[1:]] != codes[order[:-1]]
    rank[order] = np.maximum.accumulate(np.where(new, places, 0))
    slots, step = places, 1
    while True:
        group = rank[order[slots]]
        same = group[1:] == group[:-1]
        slots = slots[np.append(same, False) | np.insert(same, 0, False)]
        if not len(slots):
            return order
        starts = order[slots]
        after = np.where(starts + step < n, rank[np.minimum(starts + step, n - 1)] + 1, 0)
        key = rank[starts] * (n + 1) + after
        by = np.argsort(key, kind="stable")
        starts, key = starts[by], key[by]
        order[slots] = starts
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        rank[starts] = slots[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
        step *= 2


class WaveletRanks:
    """Counts a symbol's occurrences before a position, one bit level at a time."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> bit) & 1 == 1
            before = np.insert(np.cumsum(ones, dtype=np.int32), 0, 0)
            self.levels.append((bit, before, len(symbols) - before[-1]))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        start = np.zeros_like(end)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


class FMIndex:
    """Index of ``words``: numbers from 1 up to ``largest``, where 0 ends a passage.

    No match crosses a 0.  Give every passage a 0 before it.
    """

    def __init__(self, words: np.ndarray, largest: int):
        ends = words == 0
        codes = np.where(ends, np.cumsum(ends), words + ends.sum())  # every 0 sorts apart
        order = suffix_order(codes)
        self.before = words[order - 1]
        self.ranks = WaveletRanks(np.append(self.before, largest))
        self.first = np.cumsum(np.insert(np.bincount(words, minlength=largest + 1), 0, 0))
        kept = (order % SAMPLE == 0) | (self.before == 0)
        self.kept, self.sample_at, self.samples = kept, np.cumsum(kept) - 1, order[kept]

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.ranks.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of ``phrases``, one per row, padded on the left with 0."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        for symbol in phrases.T[::-1]:
            live = np.nonzero((symbol > 0) & (low < high))[0]
            low[live], high[live] = self._step(symbol[live], low[live]), self._step(symbol[live], high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in ``words`` of suffix rows, walking back to the nearest sample."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(away := np.nonzero(~self.kept[rows])[0]):
            rows[away] = self._step(self.before[rows[away]], rows[away])
            steps[away] += 1
        return self.samples[self.sample_at[rows]] + steps
