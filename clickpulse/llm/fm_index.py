"""FM-index over integer symbols: the Burrows-Wheeler transform in a wavelet tree of packed bits."""

from __future__ import annotations

import numpy as np

from clickpulse.llm.suffix_array import suffix_array


class Bits:
    """Packed bits that count the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.r_[bits, np.zeros(64 - len(bits) % 64, bool)], bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)][:-1]

    def ones(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """Counts of any symbol before any place. Each level holds one bit of every symbol, zeros sorted to the front."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones), len(ones) - int(ones.sum())))
            symbols = np.r_[symbols[~ones], symbols[ones]]

    def place(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the next occurrence of the symbol from that place on lies on the last level."""
        for bit, level, zeros in self.levels:
            ones = level.ones(places)
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places


class FMIndex:
    """Finds the places of a text where a pattern starts, reading the pattern from its end."""

    def __init__(self, symbols: np.ndarray):
        """symbols: integers from 1 on; 0 is put behind them as the end of the text."""
        symbols = np.r_[symbols, 0]
        self.order = suffix_array(symbols)
        last = symbols[self.order - 1]
        self.tree = WaveletTree(last)
        counts = np.bincount(symbols, minlength=int(symbols.max()) + 1)
        self.first = np.cumsum(counts) - counts
        self.begin = self.tree.place(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def matching_statistics(self, text: np.ndarray, ends: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each end in a text, how many symbols before it also stand elsewhere in the index, and where.

        The search goes back from all ends together. It stops at the threshold, or once a single place is
        left: the text is part of the index, so that place is its own. Returns lengths and the intervals
        [low, high) of the suffix array.
        """
        length = np.zeros(len(ends), np.int64)
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.order))
        live = np.arange(len(ends))
        for step in range(1, threshold + 1):
            symbol = text[ends[live] - step]
            start = self.first[symbol] - self.begin[symbol]
            low[live] = start + self.tree.place(symbol, low[live])
            high[live] = start + self.tree.place(symbol, high[live])
            live = live[high[live] - low[live] > 1]
            length[live] = step
        return length, low, high


def least_holder(symbols: np.ndarray, holders: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """For each window that ends at ends, the least holder of a place where the same symbols start."""
    index = FMIndex(symbols)
    length, low, high = index.matching_statistics(symbols, ends, window)
    result = holders[ends - 1].copy()
    found = np.flatnonzero(length == window)
    if len(found):
        # Intervals of different windows of one length do not overlap, so each place is looked at once.
        starts, of = np.unique(low[found], return_inverse=True)
        stops = np.zeros(len(starts), np.int64)
        stops[of] = high[found]
        ranked = np.r_[holders, holders[:1]][np.r_[index.order, 0]]
        result[found] = np.minimum.reduceat(ranked, np.stack([starts, stops], axis=1).reshape(-1))[::2][of]
    return result
