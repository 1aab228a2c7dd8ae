"""A trie packed into two arrays.

The child of slot ``s`` by label ``c`` is slot ``BASE[s] + c``, and ``CHECK``
there names ``s``.  Nodes whose children leave gaps for each other share the
same stretch, so both arrays are hardly longer than the trie has nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ROOT = 0
FREE = -1


class DoubleArray:
    """The trie of label sequences, given as one array of labels (0 and up) and each sequence's length."""

    def __init__(self, labels: np.ndarray, lengths: np.ndarray) -> None:
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, FREE)
        self.check[ROOT] = ROOT
        self._low = 1  # no slot before it is worth a look
        self.levels = [np.array([ROOT])]  #: the slots of the nodes at each depth
        starts, width = np.cumsum(lengths) - lengths, int(labels.max(initial=0)) + 1
        rows, slots = np.flatnonzero(lengths), np.zeros(len(lengths), np.int64)
        while len(rows):
            depth = len(self.levels) - 1
            nodes, at = np.unique(slots[rows] * width + labels[starts[rows] + depth], return_inverse=True)
            parents, children = np.divmod(nodes, width)
            self._place(parents, children)
            placed = self.base[parents] + children
            self.levels.append(placed)
            slots[rows] = placed[at]
            rows = rows[lengths[rows] > depth + 1]

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE)])

    def _free(self, n: int) -> np.ndarray:
        """The first n free slots."""
        width = 2 * n + 4096
        while True:
            self._grow(self._low + width)
            free = self._low + np.flatnonzero(self.check[self._low:self._low + width] == FREE)
            if len(free) >= n:
                return free[:n]
            width *= 2

    def _place(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Give each parent a base at which the slots of all its children are free."""
        edges = np.append(np.flatnonzero(np.diff(parents, prepend=-1)), len(parents))
        for a, b in zip(edges[:-1][np.diff(edges) > 1], edges[1:][np.diff(edges) > 1], strict=True):
            parent, own = parents[a], labels[a:b]
            offsets, at = own - own[0], self._low
            while True:
                self._grow(at + int(offsets[-1]) + 4096)
                tries = at + np.flatnonzero(self.check[at:at + 4096] == FREE)
                for offset in offsets[1:]:
                    tries = tries[self.check[tries + offset] == FREE]
                if len(tries):
                    break
                at += 4096
            self.base[parent] = tries[0] - own[0]
            self.check[tries[0] + offsets] = parent
        single = edges[:-1][np.diff(edges) == 1]
        slots = self._free(len(single))
        self.base[parents[single]] = slots - labels[single]
        self.check[slots] = parents[single]
        self._low = int(self._free(1)[0])

    def walk(self, labels: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 1, the sequences that reach it in the trie, and their slots there."""
        starts, rows, depth = np.cumsum(lengths) - lengths, np.flatnonzero(lengths), 0
        slots = np.full(len(rows), ROOT)
        while len(rows):
            to = self.base[slots] + labels[starts[rows] + depth]
            inside = (to > ROOT) & (to < len(self.check))
            inside[inside] = self.check[to[inside]] == slots[inside]
            rows, slots = rows[inside], to[inside]
            if len(rows):
                yield rows, slots
            depth += 1
            longer = lengths[rows] > depth
            rows, slots = rows[longer], slots[longer]
