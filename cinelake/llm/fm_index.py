"""An FM-index over integer texts: suffix array, wavelet matrix, backward search."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``text``, by doubling the compared length until all differ."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:n - width] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        fresh = np.empty(n, np.int64)
        fresh[order] = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = fresh
        width *= 2
        if n == 0 or rank[order[-1]] == n - 1:
            return order


class WaveletMatrix:
    """Counts of a symbol before a place, through one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            packed = np.packbits(ones.astype(np.uint8), bitorder="little")
            packed = np.append(packed, np.zeros(8 + -len(packed) % 8, np.uint8)).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed))]).astype(np.int64)
            zeros = len(symbols) - int(ones.sum())
            self.levels.append((bit, packed, before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        start = np.zeros(len(place), np.int64)
        for bit, packed, before, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            counts = []
            for at in (start, place):
                word, rest = at >> 6, (at & 63).astype(np.uint64)
                counts.append(before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1))))
            start = np.where(one, zeros + counts[0], start - counts[0])
            place = np.where(one, zeros + counts[1], place - counts[1])
        return place - start


class FMIndex:
    """Find phrases in a text of symbols from 1 up; every ``sample``-th suffix position is kept."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        text = np.append(text.astype(np.int64), 0)
        order = suffix_array(text)
        bits = max(1, int(text.max()).bit_length())
        self.last = text[order - 1]
        self.matrix = WaveletMatrix(self.last, bits)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=(1 << bits)))])
        self.kept = order % sample == 0
        self.kept_before = np.cumsum(self.kept) - 1
        self.positions = order[self.kept]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each phrase (rows, padded in front with 0), from their ends backward."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for column in phrases.T[::-1]:
            used = (column > 0) & (column < len(self.first) - 1) & (low < high)
            gone = (column >= len(self.first) - 1)
            symbol = column[used]
            low[used] = self.first[symbol] + self.matrix.rank(symbol, low[used])
            high[used] = self.first[symbol] + self.matrix.rank(symbol, high[used])
            high[gone] = low[gone]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to the next kept one."""
        rows, steps, out = rows.copy(), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            at = rows[open_]
            kept = self.kept[at]
            out[open_[kept]] = self.positions[self.kept_before[at[kept]]] + steps[open_[kept]]
            open_ = open_[~kept]
            symbol = self.last[rows[open_]]
            rows[open_] = self.first[symbol] + self.matrix.rank(symbol, rows[open_])
            steps[open_] += 1
        return out
