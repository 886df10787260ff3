"""Text quality scores from gradient-boosted trees over statistics of each document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.texts import slices, text_bytes, words

# Labelled documents learned from: a fixed choice by hash.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE, SMOOTH = 60, 4, 64, 0.2, 5.0

# Character classes whose shares describe a text; bytes of other letters come last.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r", b".,;:", b"!?",
           b"|\t", b"#$%&*+/<=>@\\^_~", b"'\"()-[]`{}")
FEATURES = len(CLASSES) + 1 + 5
_CLASS = np.full(256, len(CLASSES), np.int64)
for _k, _members in enumerate(CLASSES):
    _CLASS[list(_members)] = _k


def statistics(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` numbers per text; all are 0 for an empty one.

    Shares of the character classes, logarithm of the length, words per byte,
    share of distinct words, share of words equal to the one before, and words
    per line.
    """
    n, kinds = len(starts) - 1, len(CLASSES) + 1
    size = np.diff(starts)
    row = np.repeat(np.arange(n), size)
    share = np.bincount(row * kinds + _CLASS[data], minlength=n * kinds).reshape(n, kinds).astype(float)
    lines = share[:, 4] + 1
    word, of = words(data, starts)
    count = np.bincount(of, minlength=n)
    distinct = np.bincount((np.unique((of.astype(np.uint64) << np.uint64(52)) | (word >> np.uint64(12)))
                            >> np.uint64(52)).astype(np.int64), minlength=n)
    again = np.bincount(of[1:][(word[1:] == word[:-1]) & (of[1:] == of[:-1])], minlength=n)
    some = np.maximum(count, 1)
    return np.column_stack([share / np.maximum(size, 1)[:, None], np.log1p(size), count / np.maximum(size, 1),
                            distinct / some, again / some, count / lines * (size > 0)])


@dataclass
class Trees:
    """Complete binary trees flattened into arrays: split of every inner node, value of every leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row, all trees at once."""
        node = np.zeros((len(x), len(self.feature)), np.int64)
        tree, row = np.arange(len(self.feature))[None], np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        total = self.start + self.value[tree, node - self.feature.shape[1]].sum(1)
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for 0/1 labels; each split is the best one over histograms of binned values.

    Without rows, or with one label only, every text gets the smoothed share of label 1.
    """
    inner, width = 2**DEPTH - 1, x.shape[1]
    share = (y.sum() + 1) / (len(y) + 2)
    trees = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)),
                  float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return trees
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0)
    binned = np.column_stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(width)])
    total = np.full(len(x), trees.start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        for level in range(DEPTH):
            base, n = 2**level - 1, 2**level
            cell = ((node - base)[:, None] * width + np.arange(width)) * BINS + binned
            g, h = (np.bincount(cell.ravel(), np.repeat(v, width), n * width * BINS).reshape(n, width, BINS).cumsum(2)
                    for v in (gradient, weight))
            all_g, all_h = g[..., -1:], h[..., -1:]
            gain = g**2 / (h + SMOOTH) + (all_g - g)**2 / (all_h - h + SMOOTH) - all_g**2 / (all_h + SMOOTH)
            best = gain[..., :-1].reshape(n, -1).argmax(1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            trees.feature[t, base:base + n] = feature
            trees.threshold[t, base:base + n] = edges[cut, feature]
            node = 2 * node + 1 + (binned[np.arange(len(x)), feature[node - base]] > cut[node - base])
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1)
        trees.value[t] = RATE * g / (h + SMOOTH)
        total += trees.value[t][leaf]
    return trees


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        data, starts = text_bytes(batch["text"])
        for a, b in slices(starts):
            yield batch.slice(a, b - a), statistics(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])


def train(docs: DataFrame, labels: DataFrame) -> Trees:
    """Trees for ``labels`` (``doc_id``, ``label`` 0 or 1), from at most ``TRAINING_ROWS`` labelled whole texts."""
    chosen = (labels.where("label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _measured(batches):
            yield pa.RecordBatch.from_arrays(
                [part["label"], pa.FixedSizeListArray.from_arrays(x.ravel(), FEATURES).cast(pa.list_(pa.float64()))],
                ["label", "x"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text").mapInArrow(
        measure, "label int, x array<double>").toArrow()
    x = np.array(rows["x"].combine_chunks().flatten()).reshape(-1, FEATURES)
    order = np.lexsort((*x.T, rows["label"]))
    return fit(x[order], np.array(rows["label"], float)[order])


def score(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` with ``quality``, the probability of label 1 of every whole text; a null text counts as empty."""
    docs = docs.drop("quality")
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _measured(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.predict(x))],
                                             [*part.schema.names, "quality"])

    return docs.mapInArrow(judge, T.StructType([*docs.schema]).add("quality", "double"))
