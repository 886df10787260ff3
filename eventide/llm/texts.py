"""Whole text columns as byte arrays, with hashes of any substring.

Functions here run inside Spark tasks on Arrow batches.  A null text counts as
an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at once inside a task.
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# Powers of the base and of its inverse: each is one of the first ``_NEAR`` times one of every ``_NEAR``-th.
_NEAR = 1 << 16


def _row_of_powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % (1 << 64), np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_near = [_row_of_powers(int(base), _NEAR) for base in (_BASE, _INVERSE)]
_far = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the ``n + 1`` positions where rows begin."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(starts: np.ndarray, limit: int = SLICE_BYTES, rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes and ``rows`` rows; a longer text is a range of its own."""
    first, n = 0, len(starts) - 1
    while first < n:
        last = int(np.searchsorted(starts, starts[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + rows, n)
        yield first, last
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on the whole input."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PrefixHash:
    """Polynomial hashes modulo 2**64 of every prefix, from which any substring's hash follows."""

    def __init__(self, data: np.ndarray):
        steps = len(data) // _NEAR + 1
        if len(_far[0]) < steps:
            for k, base in enumerate((_BASE, _INVERSE)):
                _far[k] = _row_of_powers(pow(int(base), _NEAR, 1 << 64), steps)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        self.sums[1:] = data
        self.sums[1:] += np.uint64(1)
        self._scale(self.sums[1:], 0)
        np.cumsum(self.sums, out=self.sums)

    @staticmethod
    def _scale(x: np.ndarray, k: int) -> None:
        """Multiply every number by the power that belongs to its place."""
        for step, at in enumerate(range(0, len(x), _NEAR)):
            part = x[at:at + _NEAR]
            part *= _near[k][:len(part)]
            part *= _far[k][step]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each ``data[start:end]``."""
        out = self.sums[end] - self.sums[start]
        out *= _near[1][start & (_NEAR - 1)]
        out *= _far[1][start // _NEAR]
        return out

    def windows(self, width: int) -> np.ndarray:
        """Hash of each substring of ``width`` bytes, by its start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        out = self.sums[width:] - self.sums[:n]
        self._scale(out, 1)
        return out


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words(data: np.ndarray, starts: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word between ASCII white space and the number of its row; A-Z count as a-z."""
    data = _LOWER[data] if lower else data
    gap = _SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    before = np.concatenate(([True], gap))
    after = np.concatenate((gap, [True]))
    begin = np.flatnonzero(~after & (before | cut))
    end = np.flatnonzero(~before & (after | cut))
    return mixed(PrefixHash(data).of(begin, end)), np.searchsorted(starts, begin, "right") - 1


def shingles(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words per row as sorted 52-bit hashes, and where each row's begin.

    A row with fewer words has its whole sequence as one; a row without words
    has none.  Takes at most 4096 rows.
    """
    word, row = words(data, starts)
    n = len(starts) - 1
    count = np.bincount(row, minlength=n)
    first = np.concatenate(([0], np.cumsum(count)))
    run = np.zeros(len(word), np.uint64)
    length = np.minimum(count, size)[row]
    left = first[1:][row] - np.arange(len(word))
    for k in range(size):
        has = np.flatnonzero((k < length) & (left > k))
        run[has] = mixed(run[has] + word[has + k] + np.uint64(k + 1))
    whole = left >= length
    key = (row[whole].astype(np.uint64) << np.uint64(52)) | (run[whole] >> np.uint64(12))
    key = np.unique(key)
    bounds = np.searchsorted(key, np.arange(n + 1, dtype=np.uint64) << np.uint64(52)) if n < 4096 else np.append(
        np.searchsorted(key, np.arange(n, dtype=np.uint64) << np.uint64(52)), len(key))
    return key & np.uint64((1 << 52) - 1), bounds
