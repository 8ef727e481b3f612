"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A column of texts is one run of UTF-8 bytes; word starts and ends come from comparing
neighbouring bytes, and a word's hash is a difference of running sums. All work is on
arrays, a few megabytes at a time, so a task needs little memory (a single text is
never cut, so at least the longest text must fit several times).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_LIMIT = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = _BYTES.copy()
_LOWERED[65:91] = _BYTES[97:123]
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

#: ASCII white space: the blank and 0x09 to 0x0D.
SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
#: ASCII characters other than letters and digits.
SIGNS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of rows first..last-1 of a column: row (counted from first), byte places in data, hash."""
    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    sums: np.ndarray
    back: np.ndarray

    def prefixes(self, k: int) -> np.ndarray:
        """Hash of the first k bytes of each word, or of the whole of a shorter one."""
        end = np.minimum(self.start + k, self.end)
        return mix((self.sums[end] - self.sums[self.start]) * self.back[self.start] + np.uint64(k))

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.last - self.first)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For every run of k words inside one row: the index of its first word, and its hash."""
        n = len(self.hash) - k + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total, width, done, part = np.zeros(n, np.uint64), 1, 0, self.hash
        while width <= k:  # binary method: part holds runs of width words
            if k & width:
                total = total * np.uint64(pow(int(_BASE), width, 1 << 64)) + part[done:done + n]
                done += width
            part = part[:-width] * np.uint64(pow(int(_BASE), width, 1 << 64)) + part[width:] if len(part) > width else part
            width *= 2
        at = np.flatnonzero(self.row[:n] == self.row[k - 1:])
        return at, mix(total[at])


def words(column: pa.Array | pa.ChunkedArray, between: np.ndarray = SPACE, lower: bool = False) -> Iterator[Words]:
    """Split a string column into words, some rows at a time; null has no words."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("") if len(column) else column.cast(pa.large_string())
    if not len(column):
        return
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    everything = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _LIMIT, "right")) - 1)
        data, own = everything[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        yield _split(first, last, data, own, between, lower)
        first = last


def _split(first: int, last: int, data: np.ndarray, offsets: np.ndarray, between: np.ndarray, lower: bool) -> Words:
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    size = 1 << max(20, int(len(data)).bit_length())
    if size not in _powers:
        steps = np.full(size, _BASE)
        back = np.full(size, _INVERSE)
        steps[0] = back[0] = 1
        fresh = np.multiply.accumulate(steps), np.multiply.accumulate(back)
        if size > 1 << 22:
            return _words(first, last, data, offsets, start, end, lower, fresh)
        _powers[size] = fresh
    return _words(first, last, data, offsets, start, end, lower, _powers[size])


def _words(first, last, data, offsets, start, end, lower, powers) -> Words:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWERED if lower else _BYTES)[data] * powers[0][:len(data)], out=sums[1:])
    value = mix((sums[end] - sums[start]) * powers[1][start] + (end - start).astype(np.uint64))
    return Words(first, last, data, offsets, np.searchsorted(offsets, start, "right") - 1, start, end, value,
                 sums, powers[1])
