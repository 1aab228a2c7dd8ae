"""A compact n-gram trie: memory-mapped Elias-Fano levels and one-byte probabilities.

Level k holds every seen k-gram.  A node is written as its context's number in
the level above times the number of symbols plus its last symbol, so a level is
one growing sequence, and a k-gram is found by one successor search for each
symbol, relative to the context found before.
"""

from __future__ import annotations

import tempfile

import numpy as np

_BITS_OF = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_ZEROS = (8 - _BITS_OF.sum(axis=1)).astype(np.uint8)
#: Place of each zero of a byte, from 0; zeros come first in a stable order.
_ZERO_AT = np.argsort(_BITS_OF, axis=1, kind="stable")


def _mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a nameless file, which the system may drop from memory and read again."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.asarray(np.memmap(file, values.dtype, "r", shape=values.shape))


class EliasFano:
    """A growing sequence of integers: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray, universe: int):
        self.shift = max(0, (universe // max(len(values), 1)).bit_length() - 1)
        self.low = _mapped((values & ((1 << self.shift) - 1)).astype(np.uint8 if self.shift <= 8 else np.uint32))
        high = (values >> self.shift) + np.arange(len(values))
        size = (universe >> self.shift) + len(values) + 2
        bits = np.zeros(-(-size // 64) * 64, np.uint8)
        bits[high] = 1
        self.high = _mapped(np.packbits(bits, bitorder="little"))
        self.zeros = np.concatenate([[0], np.cumsum(64 - bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))])

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Place of the k-th zero, from 0, in the unary part."""
        word = np.searchsorted(self.zeros, k, "right") - 1
        rest, row = k - self.zeros[word], np.arange(len(k))
        parts = self.high.reshape(-1, 8)[word]
        upto = np.cumsum(_ZEROS[parts], axis=1, dtype=np.uint8)
        byte = (upto > rest[:, None]).argmax(axis=1)
        before = upto[row, byte] - _ZEROS[parts[row, byte]]
        return word * 64 + byte * 8 + _ZERO_AT[parts[row, byte], rest - before]

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, or -1."""
        out = np.full(len(values), -1)
        if not len(values) or not len(self.low):
            return out
        high, low = values >> self.shift, values & ((1 << self.shift) - 1)
        at = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) + 1 - high, 0)
        end = self._zero(high) - high
        last, stop = len(self.low) - 1, end
        while (open_ := at < end).any():  # the first low part that is not smaller
            middle = (at + end) >> 1
            less = self.low[np.minimum(middle, last)] < low
            at, end = np.where(open_ & less, middle + 1, at), np.where(open_ & ~less, middle, end)
        same = (at < stop) & (self.low[np.minimum(at, last)] == low)
        out[same] = at[same]
        return out


def _quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte for each value, and what the bytes stand for: means of 256 equally filled ranges."""
    edges = np.unique(np.quantile(values, np.linspace(0, 1, 257)[1:-1])) if len(values) else np.zeros(0)
    codes = np.searchsorted(edges, values).astype(np.uint8)
    total = np.bincount(codes, values, minlength=256) / np.maximum(np.bincount(codes, minlength=256), 1)
    return codes, total


class NgramTrie:
    """Interpolated Witten-Bell probabilities of a symbol after up to ``order - 1`` others.

    Built from counts of ``order``-grams, each written as one integer of ``bits``
    bits a symbol, the oldest first.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, order: int, bits: int = 5):
        self.order, self.bits, self.levels = order, bits, []
        symbols = 1 << bits
        grams = {order: (codes, counts)}
        for k in range(order - 1, 0, -1):
            ends = codes & ((1 << bits * k) - 1)
            heads = grams[k + 1][0] >> bits  # contexts at a text's start end no window
            nodes, to = np.unique(np.concatenate([ends, heads]), return_inverse=True)
            grams[k] = nodes, np.bincount(to, np.concatenate([counts, np.zeros(len(heads))]), len(nodes))
        lower = None
        above = np.zeros(1, np.int64)
        for k in range(1, order + 1):
            nodes, n = grams[k]
            parent = np.searchsorted(above, nodes >> bits) if k > 1 else np.zeros(len(nodes), np.int64)
            total = np.bincount(parent, n, len(above))
            kinds = np.bincount(parent, n > 0, len(above))
            back = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            base = 1 / symbols if k == 1 else lower[np.searchsorted(grams[k - 1][0], nodes & ((1 << bits * (k - 1)) - 1))]
            chance = n / np.maximum(total + kinds, 1)[parent] + back[parent] * base
            keys = parent * symbols + (nodes & (symbols - 1))
            (chances, chance_of), (backs, back_of) = _quantise(np.log10(chance)), _quantise(np.log10(back))
            self.levels.append((EliasFano(keys, len(above) * symbols), _mapped(chances), chance_of, _mapped(backs), back_of))
            lower, above = chance, nodes

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each code's last symbol after the ones before it."""
        out, open_ = np.zeros(len(codes)), np.arange(len(codes))
        for k in range(self.order, 0, -1):
            node = np.zeros(len(open_), np.int64)
            for j in range(k):
                context, (keys, chance, chances, back, backs) = node, self.levels[j]
                symbol = (codes[open_] >> (self.bits * (k - 1 - j))) & ((1 << self.bits) - 1)
                node = np.where(context >= 0, keys.find(np.maximum(context, 0) * (1 << self.bits) + symbol), -1)
            found = node >= 0
            out[open_[found]] += chances[chance[node[found]]]
            open_, context = open_[~found], context[~found]
            out[open_[context >= 0]] += backs[back[context[context >= 0]]]
        out[open_] -= self.bits * np.log10(2)
        return out
