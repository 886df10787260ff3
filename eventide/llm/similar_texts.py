"""Documents whose sets of word n-grams are alike, joined through signature trees.

Equal sets count as one.  Sets that could be alike meet because they agree on
one part of a fixed split of all n-grams: ``d`` differing n-grams spoil at most
``d`` parts.  Groups that meet are joined by signature trees, whose nodes hold
bitmaps and size ranges of the sets below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import components, dealt
from eventide.llm.storage import hash_filter, passes, stored
from eventide.llm.texts import mixed, shingles, slices, text_bytes

# Sets joined in one tree; larger groups are cut into blocks that meet in pairs.
TREE_SETS = 1000
FAN = 8
# Bytes of text whose n-grams a task holds at once, which takes some 60 times as much memory.
TEXT_BYTES = 1 << 18
# Hashes of parts that a task compares at once, and those packed or counted together.
PARTS, COUNTED = 1 << 18, 1 << 20
_BITS = 4096
# Sizes up to this factor apart share a split of the n-grams.
_CLASS_RATIO = 1.5


def _splits(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each set the rows, size classes and largest numbers of differing n-grams of the splits it takes part in.

    A set also takes part in the next class if a set of that class can be alike.
    """
    tops = [1]
    while tops[-1] < sizes.max(initial=1) * 2:
        tops.append(int(tops[-1] * _CLASS_RATIO) + 1)
    tops = np.array(tops)
    own = np.searchsorted(tops, sizes)
    up = np.flatnonzero(sizes * 100 // percent > tops[own])
    row, level = np.concatenate((np.arange(len(sizes)), up)), np.concatenate((own, own[up] + 1))
    differ = 2 * tops[level] * (100 - percent) // (100 + percent)
    used = (differ > 0) & (sizes[row] > 0)
    return row[used], level[used], differ[used]


def _parts(differ: np.ndarray) -> np.ndarray:
    """Parts of a split whose sets may have ``differ`` differing n-grams; more than can be spoilt."""
    return (differ + 1) * 8 // 5 + 1


def signatures(keys: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all parts of each set, split after split, and the set of each hash.

    The last four bits of a hash tell how many n-grams the part holds, up to 15.
    """
    sizes = np.diff(bounds)
    rows, hashes = [], []
    order = np.repeat(np.arange(len(sizes)), sizes)
    splits = _splits(sizes, percent)
    first = np.unique(splits[0], return_index=True)[1]
    for pick in (first, np.setdiff1d(np.arange(len(splits[0])), first)):
        row, level, differ = (x[pick] for x in splits)
        parts, depth = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.uint64)
        parts[row], depth[row] = _parts(differ), level
        base = np.concatenate(([0], np.cumsum(parts)))
        has = parts[order] > 0
        key, of = mixed(keys[has]), order[has]
        at = base[of] + ((key >> np.uint64(20)) % parts[of].astype(np.uint64)).astype(np.int64)
        n = np.bincount(at, minlength=base[-1])
        low, high = (np.bincount(at, (key >> np.uint64(s)) & np.uint64((1 << 26) - 1), base[-1]).astype(np.uint64)
                     for s in (0, 26))
        owner = np.repeat(np.arange(len(sizes)), parts)
        place = (np.arange(base[-1]) - base[owner]).astype(np.uint64)
        value = mixed(mixed(low + mixed(high)) + (depth[owner] << np.uint64(32)) + place)
        rows.append(owner)
        hashes.append(value & ~np.uint64(15) | np.minimum(n, 15).astype(np.uint64))
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    order = np.argsort(rows, kind="stable")
    return hashes[order], rows[order]


def named_parts(hashes: np.ndarray, sizes: np.ndarray, percent: int, shared: np.ndarray) -> np.ndarray:
    """Which hashes of :func:`signatures` have to be compared, given those that other sets may share.

    With ``d`` differing n-grams, the first ``d + 1`` parts of two sets in any
    order common to all have one in common.  Parts that no other set has come
    first, then the fullest, so a set with more than ``d`` parts of its own
    meets nothing, whatever phrases it borrows.
    """
    row, _, differ = _splits(sizes, percent)
    differ = differ[np.argsort(row, kind="stable")]
    split = np.repeat(np.arange(len(differ)), _parts(differ))
    order = np.lexsort((hashes, -(hashes & np.uint64(15)).astype(np.int64), shared, split))
    place = np.empty(len(hashes), np.int64)
    place[order] = np.arange(len(hashes))
    start = np.cumsum(_parts(differ)) - _parts(differ)
    return shared & (place - start[split] <= differ[split])


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return int((b[at] == a).sum())


def tree_join(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sorted sets at least ``percent`` alike, enough to connect all that are connected.

    Two trees' nodes are followed only while the bitmaps and sizes leave room
    for the overlap that their sets would need.
    """
    order = np.lexsort(([len(s) for s in sets], [int(s[0]) for s in sets]))
    sets = [sets[i] for i in order]
    bits = np.zeros((len(sets), _BITS), bool)
    for row, s in zip(bits, sets):
        row[(s % np.uint64(_BITS)).astype(np.int64)] = True
    bits = np.packbits(bits, axis=1).view(np.uint64)
    size = np.array([len(s) for s in sets])
    levels = [(size, size, bits, bits)]
    while len(levels[-1][0]) > FAN:
        low, high, some, every = levels[-1]
        at = np.arange(0, len(low), FAN)
        levels.append((np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                       np.bitwise_or.reduceat(some, at), np.bitwise_and.reduceat(every, at)))
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def near(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high, some, every = levels[level]
        most = np.minimum(high[a] - np.bitwise_count(every[a] & ~some[b]).sum(1, dtype=np.int64),
                          high[b] - np.bitwise_count(every[b] & ~some[a]).sum(1, dtype=np.int64))
        return most * (100 + percent) >= percent * (low[a] + low[b])

    found = []
    top = len(levels) - 1
    a, b = np.triu_indices(len(levels[top][0]))
    todo = [(top, a, b)]
    while todo:
        level, a, b = todo.pop()
        if len(a) > 1 << 14:
            todo += [(level, a[k:k + (1 << 14)], b[k:k + (1 << 14)]) for k in range(0, len(a), 1 << 14)]
            continue
        ok = near(level, a, b)
        a, b = a[ok], b[ok]
        if level:
            n = len(levels[level - 1][0])
            step = np.arange(FAN)
            x = np.repeat(a[:, None] * FAN + step, FAN, 1).ravel()
            y = np.tile(b[:, None] * FAN + step, (1, FAN)).ravel()
            ok = (x < n) & (y < n) & (x <= y if level > 1 else x < y)
            todo.append((level - 1, x[ok], y[ok]))
            continue
        for i, j in zip(a.tolist(), b.tolist()):
            if i != j and root(i) != root(j):
                shared = _overlap(sets[i], sets[j])
                if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                    parent[root(i)] = root(j)
                    found.append((int(order[i]), int(order[j])))
    return found


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    data, starts = text_bytes(batch["text"])
    for a, b in slices(starts, TEXT_BYTES):
        yield batch.slice(a, b - a), *shingles(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a], words)


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size and digest of every document's set, and the hashes of its parts."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, keys, bounds in _sets(batch, words):
                digests = [hashlib.blake2b(keys[a:b].tobytes(), digest_size=16).digest()
                           for a, b in zip(bounds, bounds[1:])]
                value, row = signatures(keys, bounds, percent)
                ends = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(part)))))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(bounds), pa.int64()), pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(value.view(np.int64)))],
                    ["doc_id", "n_shingles", "set_key", "parts"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, parts array<long>")


def packed_parts(hashes: np.ndarray, buckets: int) -> dict[int, np.ndarray]:
    """The upper halves of the hashes by bucket, which the lower halves choose; equal ones at most twice."""
    bucket = (hashes >> np.uint64(4) & np.uint64((1 << 28) - 1)) % np.uint64(buckets)
    code = np.sort(bucket << np.uint64(32) | hashes >> np.uint64(32))
    code = code[np.concatenate((np.ones(min(2, len(code)), bool), code[2:] != code[:-2]))]
    ends = np.flatnonzero(np.diff(code >> np.uint64(32), append=np.uint64(buckets))) + 1
    return {int(part[0] >> np.uint64(32)): part.astype(np.uint32) for part in np.split(code, ends[:-1]) if len(part)}


def _repeated_parts(sketches: DataFrame, classes: DataFrame) -> np.ndarray:
    """A filter that all parts pass which two different sets have.

    Half a hash travels for each part, and its bucket tells most of the rest.
    """
    firsts = sketches.sparkSession.sparkContext.broadcast(hash_filter(classes.select(F.xxhash64("first"))))
    buckets = (sketches.agg(F.sum("n_shingles")).first()[0] or 0) // COUNTED + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(firsts.value, batch["mark"].to_numpy())))
            for a, b in slices(np.array(batch["parts"].offsets), COUNTED):
                found = packed_parts(np.array(batch["parts"][a:b].flatten()).view(np.uint64), buckets)
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(
                    [part.tobytes() for part in found.values()], pa.binary())], ["bucket", "data"])

    def repeated(table: pa.Table) -> pa.Table:
        part = np.sort(np.frombuffer(b"".join(table["data"].to_pylist()), np.uint32))
        part = np.unique(part[1:][part[1:] == part[:-1]]).astype(np.uint64) << np.uint64(32)
        return pa.table([pa.array(part.view(np.int64))], ["part"])

    sent = sketches.select(F.xxhash64("doc_id").alias("mark"), "parts").mapInArrow(send, "bucket long, data binary")
    return hash_filter(sent.groupBy("bucket").applyInArrow(repeated, "part long"))


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    A document's set holds its distinct runs of ``words`` words, lower-cased in
    ASCII; one with fewer words has all of them as one run.  Two link when
    their intersection is at least ``percent`` of their union; a component is
    named by the smallest ``doc_id`` reachable by links.  A null or empty text,
    or one of white space only, has an empty set and links with nothing.
    """
    sketches = stored(_sketches(docs.where("doc_id IS NOT NULL"), words, percent), "sketches")
    some = sketches.where("n_shingles > 0")
    classes = some.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    context = docs.sparkSession.sparkContext
    shared_parts = context.broadcast(_repeated_parts(some, classes))

    def meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(np.array(batch["parts"].offsets), PARTS):
                rows = batch.slice(a, b - a)
                value = np.array(rows["parts"].flatten())
                row = np.repeat(np.arange(len(rows)), np.diff(rows["parts"].offsets))
                shared = passes(shared_parts.value, value)
                has = named_parts(value.view(np.uint64), rows["n_shingles"].to_numpy(), percent, shared)
                yield pa.RecordBatch.from_arrays([rows["doc_id"].take(pa.array(row[has])), pa.array(value[has])],
                                                 ["doc_id", "part"])

    parts = stored(some.select("doc_id", "n_shingles", "parts").mapInArrow(meeting, "doc_id long, part long").join(
        classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "parts")
    shared = parts.groupBy("part").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = stored(components(parts.join(shared, "part").where("doc_id <> first").select("doc_id", "first")), "groups")
    members = context.broadcast(hash_filter(groups.select(F.xxhash64("node"))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(members.value, batch["mark"].to_numpy())))
            for part, keys, bounds in _sets(batch, words):
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([keys[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    ["doc_id", "keys"])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["doc_id"].to_numpy()
        found = tree_join([np.frombuffer(k, np.uint64) for k in rows["keys"]], percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"], dtype="int64")

    keys = docs.where("doc_id IS NOT NULL").select("doc_id", "text", F.xxhash64("doc_id").alias("mark")).mapInArrow(
        sets, "doc_id long, keys binary")
    trees = keys.join(dealt(groups, TREE_SETS), "doc_id").select("doc_id", "keys", F.explode("trees").alias("tree"))
    links = trees.groupBy("tree").applyInPandas(join, "a long, b long")
    joined = components(links).select(F.col("node").alias("first"), "component")
    named = classes.join(joined, "first", "left").select("set_key", F.coalesce("component", "first").alias("component_id"))
    found = some.select("doc_id", "n_shingles", "set_key").join(named, "set_key").drop("set_key")
    return found.unionByName(sketches.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
