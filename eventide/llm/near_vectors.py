"""Near-duplicate vectors, found in the leaves of random trees.

A random plane parts two vectors with a chance that depends on their angle
alone.  So many trees are grown that any pair near enough to link shares a leaf
of one of them but for a chance of ``MISSED``, whatever else the table holds.
Leaves tell which vectors form a group; groups are then compared in full.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import components, dealt
from eventide.llm.storage import stored

# Vectors in a leaf on average; one with over four times as many is cut into blocks.
LEAF = 1024
# Chance that a pair right at the threshold shares no leaf; nearer pairs have less.
MISSED = 1e-6
# What two unit vectors rounded to half precision can lose of their cosine, and more.
_SLACK = 2e-3


def _unit(vector) -> bytes | None:
    if vector is None:
        return None
    x = np.array(vector, float)
    norm = np.sqrt((x * x).sum()) if x.ndim == 1 and len(x) and np.isfinite(x).all() else 0.0
    return (x / norm).tobytes() if norm > 0 else None


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors in double precision; null for those without a direction."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], pa.array([_unit(v) for v in batch["embedding"].to_pylist()], pa.binary())],
            ["vec_id", "unit"])


def _matrix(units: pd.Series, kind=np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(units), kind).reshape(len(units), -1)


def forest(n: int, threshold: float) -> tuple[int, int]:
    """Number and depth of the trees that ``n`` vectors need."""
    depth = max(0, int(np.ceil(np.log2(max(n, 1) / LEAF))))
    together = (1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi) ** depth
    return (1 if together == 1 else int(np.ceil(np.log(MISSED) / np.log1p(-together)))), depth


def _leaves(vectors: DataFrame, trees: int, depth: int) -> DataFrame:
    """Every vector in half precision with the leaf of each tree that it falls into, as ``key``."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = np.zeros((len(batch), trees), np.int64)
            units = batch["unit"].to_pylist()
            sizes = np.array([len(u) for u in units])
            for size in set(sizes.tolist()):
                rows = np.flatnonzero(sizes == size)
                planes = np.random.default_rng(size).normal(size=(size // 8, trees * depth))
                bits = (_matrix([units[i] for i in rows]) @ planes > 0).reshape(len(rows), trees, depth)
                leaves[rows] = (bits * (1 << np.arange(depth))).sum(2)
            half = [np.frombuffer(u).astype(np.float16).tobytes() for u in units]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(half, pa.binary()), pa.array(leaves.tolist(), pa.list_(pa.int64()))],
                ["id", "half", "leaves"])

    placed = vectors.select("id", "unit").mapInArrow(place, "id long, half binary, leaves array<long>")
    return placed.select("id", "half", F.posexplode("leaves").alias("tree", "leaf")).select(
        "id", "half", F.struct("tree", "leaf", F.length("half").alias("size")).alias("key"))


def _met(leaves: DataFrame, size: int) -> DataFrame:
    """``leaves`` with the ``pair`` of blocks to compare; every two blocks of a leaf with over ``size`` vectors meet."""
    large = stored(leaves.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > size), "large")
    blocks = F.ceil(F.col("n") * 2 / size)
    rows = leaves.join(large, "key", "left").withColumn("block", F.pmod(F.xxhash64("id"), blocks))
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda k: k != F.col("block"))
    pairs = F.transform(others, lambda k: F.struct(F.least(k, "block").alias("a"), F.greatest(k, "block").alias("b")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")))
    return rows.select("id", "half", "key", F.explode(F.when(F.col("n").isNull(), whole).otherwise(pairs)).alias("pair"))


def _near(vectors: DataFrame, threshold: float) -> DataFrame:
    """Links that join all vectors of a leaf which are, or may be, near enough through each other."""
    def join(part: pd.DataFrame) -> pd.DataFrame:
        x = _matrix(part["half"], np.float16).astype(np.float32)
        link = x @ x.T >= threshold - _SLACK
        np.fill_diagonal(link, False)
        has = np.flatnonzero(link.any(1))
        ids = part["id"].to_numpy()[has]
        return pd.DataFrame({"id": ids, "other": ids[_joined(link[np.ix_(has, has)])]})

    leaves = _leaves(vectors, *forest(vectors.count(), threshold))
    return _met(leaves, 4 * LEAF).groupBy("key", "pair").applyInPandas(join, "id long, other long")


def _joined(link: np.ndarray) -> np.ndarray:
    """For each node the one from which a search through the links first reached it; the start itself for others."""
    parent = np.full(len(link), -1)
    for start in range(len(link)):
        if parent[start] < 0:
            parent[start] = start
            todo = [start]
            while todo:
                node = todo.pop()
                new = np.flatnonzero(link[node] & (parent < 0))
                parent[new] = node
                todo += new.tolist()
    return parent


def _compared(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of each vector within one tree of :func:`dealt`, weighted by copies, and one link towards its group."""
    link = np.zeros((len(rows), len(rows)), bool)
    for at in rows.groupby(rows["unit"].str.len()).indices.values():
        x = _matrix(rows["unit"].iloc[at])
        link[np.ix_(at, at)] = x @ x.T >= threshold
    np.fill_diagonal(link, False)
    tree, block = rows["tree"].iloc[0], rows["block"].to_numpy()
    if tree["a"] != tree["b"]:
        link &= block[:, None] != block
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"id": ids, "n": link @ rows["copies"].to_numpy(), "other": ids[_joined(link)]})


def link_near(table: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``table`` (``vec_id``, ``embedding``).

    Two vectors link when their cosine in double precision is at least
    ``threshold``.  Null, empty and zero vectors and those with null or
    non-finite components link with nothing, nor do vectors of unequal length.
    A component is named by its smallest ``vec_id``, which is the one kept.
    """
    rows = stored(table.where("vec_id IS NOT NULL").select("vec_id", "embedding").mapInArrow(
        _units, "vec_id long, unit binary"), "units")
    vectors = stored(rows.where("unit IS NOT NULL").groupBy("unit").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    groups = stored(components(_near(vectors, threshold)), "groups")
    members = groups.transform(functools.partial(dealt, size=2 * LEAF, inner=True)).withColumnRenamed("doc_id", "id")
    counted = stored(
        members.join(vectors, "id").select("id", "unit", "copies", "block", F.explode("trees").alias("tree"))
        .groupBy("tree").applyInPandas(lambda part: _compared(part, threshold), "id long, n long, other long"), "counts")
    named = components(counted.select("id", "other")).withColumnRenamed("node", "id")
    links = counted.groupBy("id").agg(F.sum("n").alias("n"))
    known = vectors.join(links, "id", "left").join(named, "id", "left").select(
        "unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    found = rows.where("unit IS NOT NULL").join(known, "unit").select("vec_id", "n_links", "component_id").union(
        rows.where("unit IS NULL").select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
