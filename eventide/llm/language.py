"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with frozen counts.  A byte costs
what the longest known context says; each context that never saw the byte first
costs an escape.  The language with the shortest code for a text wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.texts import slices, text_bytes

# Bytes of context before the predicted byte.
ORDER = 4
# Training texts per language: a fixed choice by hash, whole texts.
TEXTS_PER_LANGUAGE = 1000
UNDETERMINED = "und"
# Bytes of text judged at once inside a task.
TEXT_BYTES = 1 << 20


def held_out(doc_id="doc_id"):
    """One document in five, by the checksum of its id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


_TABLE = np.arange(256, dtype=np.uint8)
_TABLE[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _contexts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every letter or gap byte with the ``ORDER`` bytes before it as one number, and where each row begins.

    Letters are lower-cased; anything else in ASCII is a gap, and gaps next to
    each other are one.
    """
    data, starts = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    data = _TABLE[data]
    first = np.zeros(len(data) + 1, bool)
    first[starts] = True
    keep = data != 32
    keep[1:] |= data[:-1] != 32
    keep |= first[:-1]
    starts = np.concatenate(([0], np.cumsum(keep)))[starts]
    data = data[keep].astype(np.uint64)
    code = data.copy()
    place = np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts))
    for k in range(1, ORDER + 1):
        past = np.full(len(data), 32, np.uint64)
        past[k:] = data[:-k] if k < len(data) else data[:0]
        past[place < k] = 32
        code |= past << np.uint64(8 * k)
    return code, starts


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in set(batch["lang"].to_pylist()):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for a, b in slices(text_bytes(texts)[1], TEXT_BYTES):
                value, n = np.unique(_contexts(texts[a:b])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(value), pa.string()), pa.array(value.astype(np.int64)), pa.array(n, pa.int64())],
                    ["lang", "code", "n"])


class ContextTree:
    """Frozen counts of one language for every context length up to ``ORDER``."""

    def __init__(self, code: np.ndarray, n: np.ndarray):
        self.levels = []
        for k in range(ORDER, -1, -1):
            seen, at = np.unique(code & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
            count = np.bincount(at, n)
            context, at = np.unique(seen >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(at, count), np.bincount(at)
            self.levels.append((k, seen, -np.log2(count / (total + kinds)[at]), context,
                                -np.log2(kinds / (total + kinds))))

    def bits(self, code: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each number, given the bytes before it."""
        cost = np.zeros(len(code))
        left = np.arange(len(code))
        for k, seen, hit, context, escape in self.levels:
            part = code[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            at = np.minimum(np.searchsorted(seen, part), len(seen) - 1)
            found = seen[at] == part
            cost[left[found]] += hit[at[found]]
            left, part = left[~found], part[~found] >> np.uint64(8)
            at = np.minimum(np.searchsorted(context, part), len(context) - 1)
            found = context[at] == part
            cost[left[found]] += escape[at[found]]
        cost[left] += 8.0
        return cost


def train(docs: DataFrame) -> dict[str, ContextTree]:
    """A context tree per non-null ``lang``, from ``TEXTS_PER_LANGUAGE`` whole texts of each that are not held out."""
    labelled = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= TEXTS_PER_LANGUAGE).select("doc_id"))
    counts = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi").select(
        "lang", "text").mapInArrow(_counts, "lang string, code long, n long")
    rows = counts.groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    return {lang: ContextTree(part["code"].to_numpy(np.uint64), part["n"].to_numpy(np.float64))
            for lang, part in sorted(rows.groupby("lang"), key=lambda x: x[0])}


def identify(docs: DataFrame, trees: dict[str, ContextTree]) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``bits_per_byte`` for every whole text.

    ``score`` is the share of the winner among all languages, judged as if the
    text had at most 64 bytes.  A text without letters, an empty or a null one
    is ``und`` with score 0; so is every text if nothing was learned.  Of
    languages with equal code lengths the first by name wins.
    """
    docs = docs.drop("lang_pred", "score", "bits_per_byte")
    names = [*trees]
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts = text_bytes(batch["text"])
            for a, b in slices(starts, TEXT_BYTES):
                part = batch.slice(a, b - a)
                code, at = _contexts(part["text"])
                size = np.diff(at)
                letters = pc.fill_null(pc.match_substring_regex(part["text"], r"\p{L}"), False).to_numpy(False)
                known = letters & (size > 0) & bool(names)
                bits = np.zeros((len(names) or 1, len(size)))
                which, kinds = pd.factorize(code, sort=True)
                for k, name in enumerate(names):
                    costs = np.concatenate((shared.value[name].bits(kinds)[which], [0.0]))
                    bits[k] = np.add.reduceat(costs, np.minimum(at[:-1], len(code))) * (size > 0)
                mean = bits / np.maximum(size, 1)
                best = mean.argmin(0)
                least = mean.min(0)
                score = 1 / np.exp2((least - mean) * np.minimum(size, 64)).sum(0)
                guess = np.where(known, np.array(names or [UNDETERMINED], object)[best], UNDETERMINED)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(guess, pa.string()), pa.array(np.where(known, score, 0.0)),
                     pa.array(np.where(known, least, 0.0))],
                    [*part.schema.names, "lang_pred", "score", "bits_per_byte"])

    schema = T.StructType([*docs.schema]).add("lang_pred", "string").add("score", "double").add("bits_per_byte", "double")
    return docs.mapInArrow(predict, schema)
