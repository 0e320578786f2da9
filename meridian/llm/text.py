"""Bytes, words and rolling hashes of many texts at once.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashes are polynomials over the bytes (or over word
hashes), taken from running totals, so their cost doesn't depend on the length
of a word or window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15 | 1
CHUNK = 1 << 18
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offset of each text; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays([c.cast(pa.large_string()) for c in column.chunks] or [pa.array([], pa.large_string())])
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every word, and for each text the number of words before it."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~BLANK[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begin, end = offsets[:-1][offsets[:-1] < len(data)], offsets[1:][offsets[1:] > 0] - 1
    first[begin], last[end] = inside[begin], inside[end]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, 2 * CHUNK), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def hash_words(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(stops, starts[i] + CHUNK, "right")))
        low, n = starts[i], stops[j - 1] - starts[i]
        power, inverse = powers(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((data[low:low + n].astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
        a, b = starts[i:j] - low, stops[i:j] - low
        out[i:j] = mix((total[b] - total[a]) * inverse[a])
        i = j
    return out


def hash_windows(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` values; one for every position where a run fits."""
    count = len(values) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(count, np.uint64)
    power, inverse = powers(CHUNK + size + 1)
    for i in range(0, count, CHUNK):
        n = min(CHUNK, count - i)
        part = values[i:i + n + size - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * power[:len(part)], out=total[1:])
        out[i:i + n] = mix((total[size:size + n] - total[:n]) * inverse[:n])
    return out


def fits(bounds: np.ndarray, size: int) -> np.ndarray:
    """Whether the run of ``size`` words that starts at each word stays in its text."""
    good = np.zeros(int(bounds[-1]), bool)
    edge = np.zeros(len(good) + 1, np.int64)
    long = np.diff(bounds) >= size
    np.add.at(edge, bounds[:-1][long], 1)
    np.add.at(edge, bounds[1:][long] - size + 1, -1)
    good[:] = np.cumsum(edge[:-1]) > 0
    return good
