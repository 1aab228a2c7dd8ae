"""Words of whole Arrow text columns as 64-bit hashes, found with numpy.

A text column arrives in a task as one UTF-8 buffer with offsets.  The
functions here find every word of every text in that buffer and hash it, a
few nanoseconds a byte, without making a Python string per word.  The buffer
is worked through in cuts of about ``CUT_BYTES``, each ending at the end of a
word, so that memory stays bounded however long one text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CUT_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

#: Bytes with A-Z turned to a-z; all others as they are.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

#: Bytes of words between white space (space, tab to carriage return).
NOT_SPACE = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])

#: Bytes of words made of digits, letters and any character beyond ASCII.
ALPHANUMERIC = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_runs(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``text_buffer`` of runs of whole rows, about ``CUT_BYTES`` each or one longer text."""
    data, offsets = text_buffer(column)
    inner = np.searchsorted(offsets, np.arange(CUT_BYTES, len(data), CUT_BYTES))
    edges = np.unique([0, *inner, len(offsets) - 1])
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        yield data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, 0 to at least n."""
    size = max(CUT_BYTES + 4096, n + 1)
    if size not in _powers:
        _powers.clear()
        up, down = np.full(size, _BASE), np.full(size, _UNBASE)
        up[0] = down[0] = 1
        _powers[size] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers[size]


def _cuts(data: np.ndarray, kind: np.ndarray):
    """Ranges of the buffer that each end where a word has ended."""
    at, n = 0, len(data)
    while at < n:
        to = min(n, at + CUT_BYTES)
        step = 4096
        while to < n:  # look back for a word's end, else ahead
            inside = kind[data[max(at, to - step) - (at < to - step):to + 1]]
            ends = np.flatnonzero(inside[:-1] & ~inside[1:])
            if len(ends):
                to = to - (len(inside) - 1) + int(ends[-1]) + 1
                break
            if to - step <= at:
                step, to = 4096, min(n, to + CUT_BYTES)
            else:
                step *= 16
        yield at, to
        at = to


def find_words(
    data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, fold: np.ndarray | None = LOWER, lead: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of every text.

    ``kind`` says which bytes words are made of, ``fold`` maps bytes before
    hashing.  With ``lead`` a piece starts where the piece before it ended,
    so that it includes the bytes before its word, and what follows a text's
    last word is a piece of its own: the pieces then cover each text.
    """
    starts, ends, hashes = [], [], []
    firsts = offsets[:-1][offsets[1:] > offsets[:-1]]
    for lo, hi in _cuts(data, kind):
        part = data[lo:hi]
        up, down = _power(len(part))
        word = kind[part]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        heads = firsts[np.searchsorted(firsts, lo):np.searchsorted(firsts, hi)] - lo
        begins[heads] = word[heads]
        stops = word.copy()
        stops[:-1] &= ~word[1:]
        tails = heads[heads > 0] - 1
        stops[tails] = word[tails]
        s, e = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        if lead:
            last = np.append(heads[heads > 0], len(part))  # texts also end a piece
            e = np.union1d(e, last)
            s = np.concatenate([[0], e[:-1]])
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTERS[part if fold is None else fold[part]] * up[:len(part)], out=sums[1:])
        starts.append(s + lo)
        ends.append(e + lo)
        hashes.append(mix((sums[e] - sums[s]) * down[s]))
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def words_per_text(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bounds of each text's words: text i has words bounds[i] to bounds[i + 1]."""
    return np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and each text's bounds.

    A text with fewer words, but some, has one window of all its words.
    """
    counts = np.diff(bounds)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(per_text)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):  # at the end of the column, and only there, a window runs out of words
        total *= _BASE
        total[:len(hashes) - k] += hashes[k:] if k else hashes
    text = np.repeat(np.arange(len(counts)), per_text)
    first = np.arange(out_bounds[-1]) - (out_bounds[:-1] - bounds[:-1])[text]
    found = mix(total[first])
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        short = _BASE
        for h in hashes[bounds[i]:bounds[i + 1]]:
            short = np.uint64((int(short) * int(_UNBASE) + int(h)) % (1 << 64))
        found[out_bounds[i]] = mix(np.array([short ^ np.uint64(counts[i])], np.uint64))[0]
    return found, out_bounds
