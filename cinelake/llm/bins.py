"""Bin packing over counts of lengths, by linear grouping.

The work depends on how many different lengths there are, not on how many
documents: bins that hold the same lengths are kept as one ``Row`` of bins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Row:
    """``bins`` equal bins; each holds, in order, (length, how many of it)."""

    bins: int
    held: tuple[tuple[int, int], ...]

    @property
    def size(self) -> int:
        return sum(length * n for length, n in self.held)


def group_lengths(counts: dict[int, int], groups: int) -> list[list[int]]:
    """Lengths, largest first, in groups that hold about as many items each."""
    most, out, held = sum(counts.values()) / max(groups, 1), [], 0.0
    for length in sorted(counts, reverse=True):
        if not out or held >= most:
            out.append([])
            held = 0
        out[-1].append(length)
        held += counts[length]
    return out


def configurations(sizes: np.ndarray, needs: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """How often to use which filling of a bin: the linear program, by column generation.

    Starts with bins of one size each.  A knapsack over the sizes' prices finds
    the next filling that saves bins, until none does.
    """
    k = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    use = np.linalg.solve(basis, needs.astype(float))
    for _ in range(30 * k):
        price = np.linalg.solve(basis.T, np.ones(k))
        best, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = sizes <= room
            worth = np.where(fits, best[np.maximum(room - sizes, 0)] + price, -1.0)
            g = int(worth.argmax())
            best[room], pick[room] = (worth[g], g) if worth[g] > best[room - 1] else (best[room - 1], -1)
        if best[capacity] <= 1 + 1e-7:
            break
        filling, room = np.zeros(k), capacity
        while room > 0:
            if pick[room] < 0:
                room -= 1
            else:
                filling[pick[room]] += 1
                room -= int(sizes[pick[room]])
        change = np.linalg.solve(basis, filling)
        ratio = np.where(change > 1e-9, np.maximum(use, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        use = use - ratio[out] * change
        use[out] = ratio[out]
        basis[:, out] = filling
    return [(basis[:, j].round().astype(int), float(use[j])) for j in range(k)]


def _take(stock: list[list[int]], wanted: int, largest: bool) -> list[tuple[int, int]]:
    """Take items from a group's (length, count) list, from its large or its small end."""
    taken = []
    while wanted:
        item = stock[0 if largest else -1]
        n = min(item[1], wanted)
        taken.append((item[0], n))
        item[1] -= n
        wanted -= n
        if not item[1]:
            stock.remove(item)
    return taken


def pack_lengths(counts: dict[int, int], capacity: int, groups: int = 192, small: float = 0.45) -> list[Row]:
    """Pack items, given as counts by length (1 to ``capacity``), into few bins.

    Lengths above ``small`` of a bin are rounded up to their group's largest
    and fillings of these few sizes are optimised; actual items then take the
    rounded ones' places, and the rest goes where it fits best.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    rows = [Row(left.pop(capacity), ((capacity, 1),))] if capacity in left else []
    large = {length: n for length, n in left.items() if length > small * capacity}
    if large:
        grouped = group_lengths(large, groups)
        stock = [[[length, large[length]] for length in g] for g in grouped]
        sizes, needs = np.array([g[0] for g in grouped]), np.array([sum(large[x] for x in g) for g in grouped])
        for filling, use in configurations(sizes, needs, capacity):
            slots = [g for g in np.flatnonzero(filling) for _ in range(filling[g])]
            bins = int(use + 1e-7)
            for g in set(slots):
                bins = min(bins, sum(n for _, n in stock[g]) // int(filling[g]))
            if not bins or not slots:
                continue
            # Every other place is filled from the small end, so that bins come out alike.
            columns = [_take(stock[g], bins, k % 2 == 0) for k, g in enumerate(slots)]
            while columns[0]:
                n = min(column[0][1] for column in columns)
                rows.append(Row(n, tuple((column[0][0], 1) for column in columns)))
                columns = [[(x, m - n)] * (m > n) + rest for (x, m), *rest in columns]
        left = {x: n for x, n in left.items() if x not in large} | {x: n for s in stock for x, n in s}
    return _best_fit(rows, left, capacity)


def _best_fit(rows: list[Row], left: dict[int, int], capacity: int) -> list[Row]:
    """Put the remaining items, largest first, where the least room stays; open bins when none fits."""
    by_room: list[list[Row]] = [[] for _ in range(capacity + 1)]
    for row in rows:
        by_room[capacity - row.size].append(row)
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            room = next((r for r in range(length, capacity + 1) if by_room[r]), None)
            row = by_room[room].pop() if room is not None else Row(-(-n // (capacity // length)), ())
            room = capacity - row.size
            each = min(room // length, n)
            bins = min(row.bins, n // each)
            by_room[room - each * length].append(Row(bins, (*row.held, (length, each))))
            if row.bins > bins and row.held:
                by_room[room].append(Row(row.bins - bins, row.held))
            n -= bins * each
    return [row for same in by_room for row in same]
