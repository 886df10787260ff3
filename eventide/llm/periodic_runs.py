"""Stretches of text that repeat the same words over and over.

The words of many documents form one sequence, which recompression turns into
a run-length grammar: blocks of one symbol become a symbol, then pairs of two
symbols do, and so on until one is left.  Equal passages get equal symbols, so
how far two places agree, to the left or the right, takes a few steps per
level of the grammar.

A run that holds its period ``q`` at least ``t`` times covers a multiple of
``(t - 1) * q`` whose word stands again ``q`` words later.  Only such places are
extended, for every period.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import SLICE_BYTES, slices, text_bytes

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass
class Level:
    """Symbols of one level and how they join into phrases, the symbols of the next."""

    symbols: np.ndarray
    first: np.ndarray  # first symbol of each phrase, and the end
    phrase: np.ndarray  # phrase of each symbol
    right: np.ndarray | None  # whether a symbol can only end a pair; None where phrases are blocks of one symbol

    def agree(self, i: np.ndarray, j: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """How many symbols to pass from equal ``i`` and ``j`` to edges of phrases, and whether both arrive there."""
        if self.right is not None:
            return (self.right[i] == (step > 0)).astype(np.int64), np.ones(len(i), bool)
        a, b = (self._left(x, step) for x in (i, j))
        whole = (a == self._size(i)) & (b == self._size(j))
        return np.where(whole, 0, np.minimum(a, b)), whole | (a == b)

    def inside(self, i: np.ndarray, j: np.ndarray, step: int) -> np.ndarray:
        """How many first symbols two different phrases share that begin, seen along ``step``, at ``i`` and ``j``."""
        same = self.symbols[i] == self.symbols[j]
        if self.right is not None:
            return same.astype(np.int64)
        return np.where(same, np.minimum(self._left(i, step), self._left(j, step)), 0)

    def edge(self, phrase: np.ndarray, step: int) -> np.ndarray:
        return self.first[phrase] if step > 0 else self.first[phrase + 1] - 1

    def _size(self, i: np.ndarray) -> np.ndarray:
        return self.first[self.phrase[i] + 1] - self.first[self.phrase[i]]

    def _left(self, i: np.ndarray, step: int) -> np.ndarray:
        return self.first[self.phrase[i] + 1] - i if step > 0 else i - self.first[self.phrase[i]] + 1


def _joined(symbols: np.ndarray, begins: np.ndarray, right: np.ndarray | None, fresh: int) -> tuple[Level, np.ndarray, int]:
    """A level with phrases where ``begins`` is set, the symbols of the next one, and the next unused symbol."""
    first = np.append(np.flatnonzero(begins), len(symbols))
    upper, size = symbols[first[:-1]], np.diff(first)
    longer = np.flatnonzero(size > 1)
    other = size[longer] if right is None else symbols[first[longer] + 1]
    names, which = np.unique(upper[longer] << 32 | other, return_inverse=True)
    upper[longer] = fresh + which
    return Level(symbols, first, np.cumsum(begins) - 1, right), upper, fresh + len(names)


def grammar(symbols: np.ndarray) -> list[Level]:
    """Levels over ``symbols``, whose first and last occur nowhere else."""
    symbols = symbols.astype(np.int64)
    levels, fresh, turn = [], int(symbols.max(initial=0)) + 1, 1
    while len(symbols) > 1:
        begins = np.append(True, symbols[1:] != symbols[:-1])
        if not begins.all():
            level, symbols, fresh = _joined(symbols, begins, None, fresh)
            levels.append(level)
        # A hash that changes every turn says which symbols begin pairs and which end them.
        factor = np.uint64(0x9E3779B97F4A7C15 * turn % (1 << 64))
        right = (symbols.astype(np.uint64) * factor >> np.uint64(40) & np.uint64(1)).astype(bool)
        turn += 2
        begins = np.append(True, right[:-1] | ~right[1:])
        if not begins.all():
            level, symbols, fresh = _joined(symbols, begins, right, fresh)
            levels.append(level)
    return levels


def common_length(levels: list[Level], i: np.ndarray, j: np.ndarray, step: int) -> np.ndarray:
    """Number of equal symbols from each ``i`` and ``j`` on, to the right (``step`` 1) or to the left (-1)."""
    begin, i, j = i, i.copy(), j.copy()
    height, live = np.zeros(len(i), np.int64), np.arange(len(i))
    for h, level in enumerate(levels):
        height[live] = h
        live = live[level.symbols[i[live]] == level.symbols[j[live]]]
        if not len(live):
            break
        passed, on = level.agree(i[live], j[live], step)
        i[live] += step * passed
        j[live] += step * passed
        live = live[on]
        i[live], j[live] = level.phrase[i[live]], level.phrase[j[live]]
    for h in range(int(height.max(initial=0)) - 1, -1, -1):
        level, down = levels[h], np.flatnonzero(height > h)
        i[down], j[down] = level.edge(i[down], step), level.edge(j[down], step)
        shared = step * level.inside(i[down], j[down], step)
        i[down] += shared
        j[down] += shared
    return np.abs(i - begin)


def _places(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All places of the stretches, one stretch after the other."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def _repeated_places(symbols: np.ndarray, period: int, least: int) -> np.ndarray:
    """Places, one at least in every run of this period and ``least`` symbols, that may lie in one."""
    grid = least - period
    found = np.flatnonzero(symbols[:-period:grid] == symbols[period::grid]) * grid
    near = np.arange(1, min(3, grid // 2 + 1))
    if not len(found) or not len(near):
        return found
    equal = [(symbols.take(p, mode="clip") == symbols.take(p + period, mode="clip")).all(axis=1)
             for p in (found[:, None] + near, found[:, None] - near)]
    return found[equal[0] | equal[1]]


def runs(symbols: np.ndarray, longest: int, shortest: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at most ``longest`` symbols, by start and period.

    The first and last of ``symbols`` occur nowhere else, nor does any other
    that a run must not cross.
    """
    levels = grammar(symbols)
    found = [np.zeros((3, 0), np.int64)]
    end, step = np.zeros(len(symbols), np.int64), np.ones(len(symbols), np.int64)
    low = 1
    while low * times <= longest:
        periods = range(low, min(2 * low, longest // times + 1))
        at = [_repeated_places(symbols, q, max(shortest, times * q)) for q in periods]
        q = np.repeat(np.array(periods), [len(a) for a in at])
        at = np.concatenate(at)
        # A multiple of a known run's period shows the same run again.
        new = (end[at] <= at + q) | (q % step[at] != 0)
        at, q = at[new], q[new]
        left = common_length(levels, at - 1, at + q - 1, -1)
        length = left + common_length(levels, at, at + q, 1) + q
        has = length >= np.maximum(shortest, times * q)
        start, length, q = np.unique(np.stack(((at - left)[has], length[has], q[has])), axis=1)
        covered = _places(start, length)
        end[covered], step[covered] = np.repeat(start + length, length), np.repeat(q, length)
        found.append(np.stack((start, length, q)))
        low *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _text_runs(texts: pa.Array, shortest: int, times: int) -> list[pa.Array]:
    """Number of words, runs and collapsed text of each text."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    flat, row = pc.list_flatten(words), pc.list_parent_indices(words).to_numpy()
    real = pc.not_equal(flat, "")
    flat, row = flat.filter(real), row[real.to_numpy(zero_copy_only=False)]
    coded = flat.dictionary_encode()
    n = np.bincount(row, minlength=len(texts))
    # One symbol of its own stands before every text and after the last.
    edge = np.concatenate(([0], np.cumsum(n + 1)))
    symbols = np.empty(edge[-1] + 1, np.int32)
    symbols[edge] = len(coded.dictionary) + np.arange(len(edge))
    place = np.arange(len(row)) + row + 1
    symbols[place] = coded.indices.to_numpy()
    start, length, period = runs(symbols, int(n.max(initial=0)), shortest, times)
    text = np.searchsorted(edge, start, "right") - 1
    kept = np.ones(len(symbols), bool)
    kept[_places(start + period, length - period)] = False
    kept = kept[place]
    listed = pa.ListArray.from_arrays(
        np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32),
        pa.StructArray.from_arrays([pa.array(c) for c in (start - edge[text] - 1, length, period)], fields=list(RUN)))
    left = pa.ListArray.from_arrays(np.searchsorted(row[kept], np.arange(len(texts) + 1)).astype(np.int32), flat.filter(pa.array(kept)))
    return [pa.array(n), listed, pc.binary_join(left, pa.scalar(" ", pa.large_string()))]


def find_runs(docs: DataFrame, shortest: int = 6, times: int = 4) -> DataFrame:
    """Runs of repeated words in every text, and the text with each run cut down to its first period.

    Words stand between ASCII white space and are numbered from 0.  A run is a
    longest stretch in which words ``period`` apart are equal, for the smallest
    such period; it has at least ``shortest`` words and holds its period at
    least ``times`` times (2 or more).

    Returns ``doc_id, n_words, runs, collapsed`` for every row of ``docs``,
    repeated ids included.  ``runs`` is ordered by start, then period.
    ``collapsed`` joins the words that stay by single spaces.  A null text and
    one without words have no runs and an empty ``collapsed``.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(text_bytes(batch["text"])[1], SLICE_BYTES):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *_text_runs(part["text"], shortest, times)],
                                                 ["doc_id", "n_words", "runs", "collapsed"])

    key = docs.schema["doc_id"].dataType.simpleString()
    run = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return docs.select("doc_id", "text").mapInArrow(
        found, f"doc_id {key}, n_words bigint, runs {run}, collapsed string")


def describe_runs(docs: DataFrame) -> DataFrame:
    """One row per text: its number of runs, the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the smallest period.
    ``exponent_milli`` says how many thousandths of times it holds its period.
    """
    line = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    found = find_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.selectExpr("doc_id", "n_runs", "-longest.col2 AS start", "longest.length AS length", "-longest.col3 AS period",
                            "1000 * longest.length DIV -longest.col3 AS exponent_milli", "runs_sha256", "collapsed_sha256")
