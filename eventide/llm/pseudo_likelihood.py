"""Masked pseudo-likelihood of documents under a window network that reads both sides of every token.

Tokens are those of a byte-level vocabulary, so any word is spelled by them.
Each token is predicted itself, as the way to its leaf in a Huffman tree over
the vocabulary: the network decides at every fork.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.packing import byte_level_encoder
from eventide.llm.texts import slices, text_bytes, words

SIDES, HIDDEN = (-2, -1, 1, 2), 16
# Times that the network sees the whole corpus.
ROUNDS = 2
_STEP, _RATE = 8192, 0.05
# Weights averaged in one task.
_PART = 1 << 16


def _parts(weights: np.ndarray, n: int) -> list[np.ndarray]:
    """Vectors of tokens as context, the last for a text's edge; their scale by side; bias; vectors and bias of forks."""
    shapes = (n + 1, HIDDEN), (len(SIDES), HIDDEN), (HIDDEN,), (n, HIDDEN), (n,)
    ends = np.cumsum([0, *(int(np.prod(s)) for s in shapes)])
    return [weights[a:b].reshape(s) for a, b, s in zip(ends, ends[1:], shapes)]


def _tokens(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of each batch with the id and the row of every token."""
    encode = byte_level_encoder(tokenizer).encode
    for batch in batches:
        _, starts = text_bytes(batch["text"])
        for a, b in slices(starts):
            part = batch.slice(a, b - a)
            found = [np.array(encode(t or ""), np.int64) for t in part["text"].to_pylist()]
            yield part, np.concatenate(found), np.repeat(np.arange(b - a), [len(f) for f in found])


def corpus_counts(docs: DataFrame, tokenizer: str) -> np.ndarray:
    """Occurrences of every token of the vocabulary over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(byte_level_encoder(tokenizer).size, np.int64)
        for _, ids, _ in _tokens(batches, tokenizer):
            total += np.bincount(ids, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    found = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(byte_level_encoder(tokenizer).size, np.int64)
    out[found["token"].to_numpy()] = found["n"].to_numpy()
    return out


def huffman(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where each token's way begins, the forks of all ways and the turns taken there, and each fork's log-odds."""
    n = len(counts)
    weight = [*(counts + 1.0).tolist(), *[0.0] * (n - 1)]
    up, turn, odds = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, bool), np.zeros(n)
    heap = [(w, k) for k, w in enumerate(weight[:n])]
    heapq.heapify(heap)
    for fork in range(n, 2 * n - 1):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        up[left] = up[right] = fork
        turn[right], odds[fork - n] = True, np.log(b / a)
        heapq.heappush(heap, (a + b, fork))
    at, tokens, way = np.arange(n), np.arange(n), []
    while len(at := at[keep := at < 2 * n - 2]):
        tokens = tokens[keep]
        way.append((tokens, up[at] - n, turn[at]))
        at = up[at]
    token, fork, turns = (np.concatenate(x) for x in zip(*way))
    order = np.argsort(token, kind="stable")
    return np.searchsorted(token[order], np.arange(n + 1)), fork[order], turns[order], odds


def _sides(ids: np.ndarray, row: np.ndarray, edge: int) -> np.ndarray:
    """Tokens beside every token; beyond a text's ends stands ``edge``."""
    out = np.full((len(ids), len(SIDES)), edge)
    for k, shift in enumerate(SIDES):
        at = np.arange(max(0, -shift), len(ids) - max(0, shift))
        at = at[row[at] == row[at + shift]]
        out[at, k] = ids[at + shift]
    return out


def _forward(parts: list[np.ndarray], tree: tuple, sides: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hidden units; where each token's forks begin, the forks, the turns taken, and their log-odds by the network."""
    context, scale, bias, forks, odds = parts
    hidden = np.tanh(sum(context[sides[:, k]] * scale[k] for k in range(len(SIDES))) + bias)
    start, fork, turn, _ = tree
    size = start[ids + 1] - start[ids]
    first = np.cumsum(size) - size
    at = np.repeat(start[ids] - first, size) + np.arange(size.sum())
    logit = np.einsum("ij,ij->i", np.repeat(hidden, size, 0), forks[fork[at]]) + odds[fork[at]]
    return hidden, first, size, fork[at], turn[at], logit


def _move(table: np.ndarray, square: np.ndarray, at: np.ndarray, gradient: np.ndarray) -> None:
    """A step of the rows ``at``, with a rate per weight that falls with its past gradients."""
    order = np.argsort(at.astype(np.min_scalar_type(len(table))), kind="stable")
    first = np.flatnonzero(np.diff(at[order], prepend=-1))
    total, rows = np.add.reduceat(gradient[order], first), at[order[first]]
    square[rows] += total**2
    table[rows] -= _RATE * total / (np.sqrt(square[rows]) + 1e-6)


def _learn(parts: list[np.ndarray], squares: list[np.ndarray], tree: tuple, sides: np.ndarray, ids: np.ndarray) -> None:
    """One step towards the given tokens."""
    context, scale, _, forks, _ = parts
    hidden, first, size, fork, turn, logit = _forward(parts, tree, sides, ids)
    error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - turn).astype(np.float32) / len(ids)
    back = np.add.reduceat(error[:, None] * forks[fork], first) * (1 - hidden**2)
    beside = [context[sides[:, k]] for k in range(len(SIDES))]
    _move(parts[3], squares[3], fork, error[:, None] * np.repeat(hidden, size, 0))
    _move(parts[4], squares[4], fork, error)
    moved = np.concatenate([back * scale[k] for k in range(len(SIDES))])
    _move(context, squares[0], sides.T.ravel(), moved)
    for k, gradient in ((1, np.stack([(back * b).sum(0) for b in beside])), (2, back.sum(0))):
        squares[k] += gradient**2
        parts[k] -= _RATE * gradient / (np.sqrt(squares[k]) + 1e-6)


def train(docs: DataFrame, tokenizer: str, counts: np.ndarray) -> np.ndarray:
    """Network weights: every task learns from its share of all documents, then they are averaged, ``ROUNDS`` times."""
    n, tree = len(counts), huffman(counts)
    rng = np.random.default_rng(7)
    weights = np.concatenate([rng.normal(0, 0.1, (n + 1) * HIDDEN), np.ones(len(SIDES) * HIDDEN), np.zeros(HIDDEN),
                              np.zeros(n * HIDDEN), tree[3]]).astype(np.float32)
    context = docs.sparkSession.sparkContext
    for _ in range(ROUNDS):
        shared = context.broadcast((weights, tree))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, tree = shared.value
            own, seen = start.copy(), 0
            parts, squares = _parts(own, n), _parts(np.zeros_like(own), n)
            for _, ids, row in _tokens(batches, tokenizer):
                sides = _sides(ids, row, n)
                order = np.random.default_rng(len(ids)).permutation(len(ids))
                for at in range(0, len(order), _STEP):
                    pick = order[at:at + _STEP]
                    _learn(parts, squares, tree, sides[pick], ids[pick])
                seen += len(ids)
            if seen:
                cut = [own[k:k + _PART].tobytes() for k in range(0, len(own), _PART)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(cut))), pa.array([float(seen)] * len(cut)), pa.array(cut, pa.binary())],
                    ["part", "seen", "w"])

        def mean(rows: pd.DataFrame) -> pd.DataFrame:
            total = sum(s * np.frombuffer(w, np.float32).astype(float) for s, w in zip(rows["seen"], rows["w"]))
            return pd.DataFrame({"part": rows["part"][:1], "w": [(total / rows["seen"].sum()).astype(np.float32).tobytes()]})

        learned = docs.select("text").mapInArrow(learn, "part long, seen double, w binary")
        found = learned.groupBy("part").applyInPandas(mean, "part long, w binary").toPandas().sort_values("part")
        if len(found):
            weights = np.frombuffer(b"".join(found["w"]), np.float32)
    return weights


def score(docs: DataFrame, tokenizer: str, counts: np.ndarray, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``n_words``, the summed log-probability ``log_likelihood`` of all tokens and its share ``per_word``.

    Every token of a whole text is predicted from the tokens beside it.  A text
    without words has no ``per_word``; an empty or null one has sum 0.
    """
    docs = docs.drop("n_words", "log_likelihood", "per_word")
    shared = docs.sparkSession.sparkContext.broadcast((weights, huffman(counts)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, tree = shared.value
        parts = _parts(weights, len(tree[3]))
        for part, ids, row in _tokens(batches, tokenizer):
            sides, log_p = _sides(ids, row, len(tree[3])), np.zeros(len(ids))
            for at in range(0, len(ids), _STEP):
                to = slice(at, at + _STEP)
                _, first, _, _, turn, logit = _forward(parts, tree, sides[to], ids[to])
                log_p[to] = -np.add.reduceat(np.logaddexp(0, np.where(turn, -logit, logit)), first)
            n = np.bincount(words(*text_bytes(part["text"]))[1], minlength=len(part))
            total = np.bincount(row, log_p, len(part))
            mean = pa.array(total / np.maximum(n, 1), mask=n == 0)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(n), pa.array(total), mean],
                                             [*part.schema.names, "n_words", "log_likelihood", "per_word"])

    schema = T.StructType([*docs.schema]).add("n_words", "long").add("log_likelihood", "double").add("per_word", "double")
    return docs.mapInArrow(judge, schema)
