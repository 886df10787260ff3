"""Removal of passages that already occurred in an earlier document, by a hash-compared suffix sort.

A passage is any string of ``WIDTH`` bytes.  Of its short substrings the one
with the smallest hash is its anchor, so equal passages have equal anchors
wherever they stand, and only anchors travel between tasks:

1. every anchor sends hashes of itself and of its surroundings, which tell
   whether all of the surroundings occurred before, or some may have;
2. only in the second case the surrounding bytes follow; their suffixes are
   sorted, and equal neighbours are the repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.texts import PrefixHash, mixed, slices, text_bytes

WIDTH, ANCHOR = 50, 24
REACH = WIDTH - ANCHOR
# Bytes of text handled in one slice, and bytes whose anchors are compared in one task.
SLICE, BUCKET = 4 << 20, 4 << 20
# Bytes of whole texts whose anchors are looked for at once, which takes some 64 times as much memory.
BLOCK = 1 << 19
_RECORD = np.dtype([("gram", "<u4"), ("around", "<u4"), ("more", "<u2")])


def packed(*columns: np.ndarray) -> bytes:
    """Whole numbers as steps from one to the next, equal bytes of all steps side by side: few bytes once compressed."""
    steps = [np.diff(c.astype(np.int64), prepend=0).view(np.uint8).reshape(-1, 8).T for c in columns]
    return b"".join(s.tobytes() for s in steps)


def unpacked(data: bytes, columns: int = 1) -> np.ndarray:
    """The columns that ``packed`` took, one per row."""
    steps = np.frombuffer(data, np.uint8).reshape(columns, 8, -1).transpose(0, 2, 1)
    return np.ascontiguousarray(steps).view(np.int64)[..., 0].cumsum(1)


def _sliding(x: np.ndarray, width: int, extreme) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        x, span = extreme(x[:-span], x[span:]), 2 * span
    return extreme(x[:len(x) - (width - span)], x[width - span:]) if span < width else x


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash of each anchor, begin and end of its surroundings, their hash, and its row.

    The surroundings hold every passage of the anchor; none crosses the end of a text.
    """
    found = [_block_anchors(data[:0], starts[:1] * 0)]
    for first, last in slices(starts, BLOCK):
        at = starts[first]
        gram, begin, end, around, row = _block_anchors(data[at:starts[last]], starts[first:last + 1] - at)
        found.append((gram, begin + at, end + at, around, row + first))
    return tuple(np.concatenate(part) for part in zip(*found))


def _block_anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    if len(data) < WIDTH:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none.astype(np.uint64), none
    prefix = PrefixHash(data)
    gram = mixed(prefix.windows(ANCHOR))
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    least = np.where(row[:len(data) - WIDTH + 1] == row[WIDTH - 1:], _sliding(gram, REACH + 1, np.minimum), 0)
    edge = np.zeros(REACH, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate((edge, least, edge)), REACH + 1, np.maximum) == gram)
    row = row[at]
    begin, end = np.maximum(at - REACH, starts[row]), np.minimum(at + WIDTH, starts[row + 1])
    return gram[at], begin, end, mixed(prefix.of(begin, end) + (at - begin).astype(np.uint64)), row


def suffix_order(data: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``start`` by their first ``width`` bytes, and which equal the one before.

    A bottom-up mergesort: each suffix finds its place in the neighbouring run by
    binary search, and two suffixes are compared by searching for the length of
    their common extension with prefix hashes.  Equal neighbours are compared
    byte by byte in the end, so a hash collision can't join them.
    """
    prefix, n = PrefixHash(data), len(start)
    head = np.zeros(n, np.uint64)
    for k in range(8):
        head = (head << np.uint64(8)) | data[start + k]

    def less(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = head[a] < head[b]
        tie = np.flatnonzero(head[a] == head[b])
        x, y = start[a[tie]], start[b[tie]]
        low, high = np.full(len(tie), 8), np.full(len(tie), width)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = prefix.of(x, x + middle) == prefix.of(y, y + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        last = np.minimum(low, width - 1)
        out[tie] = (low < width) & (data[x + last] < data[y + last])
        return out

    order, place, run = np.arange(n), np.arange(n), 1
    while run < n:
        block = place // run
        low = np.minimum((block ^ 1) * run, n)
        begin, high = low, np.minimum(low + run, n)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            own, other = order[open_], order[middle]
            right = block[open_] % 2 == 1
            before = less(np.where(right, own, other), np.where(right, other, own)) ^ right
            low = low.copy()
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        merged = np.empty(n, np.int64)
        merged[(block // 2) * 2 * run + place % run + low - begin] = order
        order, run = merged, 2 * run
    same = np.zeros(n, bool)
    a, b = start[order[:-1]], start[order[1:]]
    same[1:] = True
    for k in range(width):
        same[1:] &= data[a + k] == data[b + k]
    return order, same


def earlier_passages(data: np.ndarray, start: np.ndarray, size: np.ndarray, doc: np.ndarray) -> tuple:
    """Record and offset of passages that also stand in a record of a smaller ``doc``.

    Of passages next to each other the first and the last are enough, since the
    two cover what lies between.  Hashes propose them and the suffix sort
    decides; should it reject one, all passages are sorted.
    """
    count = size - WIDTH + 1
    of = np.repeat(np.arange(len(size)), count)
    offset = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    at = start[of] + offset
    if not len(at):
        return of, offset
    value, owner = PrefixHash(data).of(at, at + WIDTH), doc[of]
    by = np.lexsort((owner, value))
    new = np.concatenate(([True], value[by][1:] != value[by][:-1]))
    earliest = np.empty(len(at), np.int64)
    earliest[by] = by[np.flatnonzero(new)][np.cumsum(new) - 1]
    again = np.concatenate(([False], owner[earliest] < owner, [False]))
    next_to = np.concatenate(([False], of[1:] == of[:-1], [False]))
    inner = again[:-2] & next_to[:-1] & again[2:] & next_to[1:]
    for picked in (np.flatnonzero(again[1:-1] & ~inner), np.flatnonzero(again[1:-1])):
        sorted_ = np.union1d(picked, earliest[picked])
        if not len(sorted_):
            return of[:0], offset[:0]
        order, same = suffix_order(data, at[sorted_], WIDTH)
        sorted_ = sorted_[order]
        least = np.minimum.reduceat(owner[sorted_], np.flatnonzero(~same))[np.cumsum(~same) - 1]
        found = sorted_[least < owner[sorted_]]
        if np.isin(picked, found).all():
            break
    return of[found], offset[found]


def covered(spans: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` bytes lie in any ``[start, end)`` of ``spans``; takes a few bytes of memory for each."""
    spans = spans[np.argsort(spans[:, 0])]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(spans)), bool), spans[1:, 0] > reach[:-1])))
    step = np.zeros(size + 1, np.int8)
    step[spans[first, 0]] += 1
    step[reach[np.append(first[1:], len(spans))[:len(first)] - 1]] -= 1
    return np.cumsum(step[:size], dtype=np.int8).view(bool)


def _texts(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """One slice's documents in order, their bytes, and where each begins."""
    table = table.sort_by("doc_id")
    return table, *text_bytes(table["text"].cast(pa.large_string()).combine_chunks())


def _dealt(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(rows):
            yield int(bucket[rows[0]]), rows


def _rows(rows: list[tuple], names: str) -> pa.Table:
    kinds = {"bucket": pa.int64(), "slice": pa.int64(), "data": pa.binary(), "more": pa.binary()}
    columns = names.split()
    return pa.table([pa.array(c, kinds[k]) for c, k in zip(zip(*rows) if rows else [()] * len(columns), columns)], columns)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, but with ``n_bytes``, removed ``spans`` of bytes and the ``kept`` bytes.

    A byte goes when it is covered by a string of 50 bytes that also stands in
    a document with a smaller ``doc_id``.  Strings are judged on the input and
    never cross documents; a null text counts as empty.  Rows without a
    ``doc_id`` are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").drop("n_bytes", "spans", "kept")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = np.uint64(total // BUCKET + 1)
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    slice_ = F.pmod(F.xxhash64("doc_id"), F.lit(total // SLICE + 1)).alias("slice")
    sliced = docs.select("doc_id", "text", others, slice_)
    schema = T.StructType([sliced.schema["others"]]).add("n_bytes", "long").add(
        "spans", T.ArrayType(T.ArrayType(T.LongType()))).add("kept", "binary")
    sliced = sliced.groupBy("slice")

    def send(table: pa.Table) -> pa.Table:
        number = table["slice"][0].as_py()
        table, data, starts = _texts(table)
        gram, _, _, around, row = anchors(data, starts)
        record = np.zeros(len(gram), _RECORD)
        record["gram"], record["around"], record["more"] = gram >> np.uint64(32), around >> np.uint64(32), around & np.uint64(65535)
        doc = table["doc_id"].to_numpy()[row]
        return _rows([(k, number, record[at].tobytes(), packed(doc[at])) for k, at in _dealt(gram % buckets)],
                     "bucket slice data more")

    def judge(table: pa.Table) -> pa.Table:
        """2: all of the surroundings stand in an earlier document.  1: some may, or later ones may refer to them."""
        parts = [np.frombuffer(d, _RECORD) for d in table["data"].to_pylist()]
        record = np.concatenate(parts)
        doc = np.concatenate([unpacked(d)[0] for d in table["more"].to_pylist()])
        around = record["around"].astype(np.uint64) << np.uint64(16) | record["more"]
        order = np.lexsort((doc, around, record["gram"]))
        gram, around, doc = record["gram"][order], around[order], doc[order]
        new_gram = np.concatenate(([True], gram[1:] != gram[:-1]))
        new = new_gram | np.concatenate(([True], around[1:] != around[:-1]))
        first = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
        which = np.cumsum(new_gram) - 1
        state = np.zeros(len(doc), np.uint8)
        state[order] = np.where(first < doc, 2, np.bincount(which, new)[which] > 1)
        ends = np.cumsum([0, *map(len, parts)])
        return _rows([(b, s, state[i:j].tobytes()) for b, s, i, j in
                      zip(table["bucket"].to_pylist(), table["slice"].to_pylist(), ends, ends[1:])], "bucket slice data")

    def follow(table: pa.Table, judged: pa.Table) -> pa.Table:
        number = judged["slice"][0].as_py() if len(judged) else 0
        table, data, starts = _texts(table)
        gram, begin, end, _, row = anchors(data, starts)
        bucket, state = gram % buckets, np.zeros(len(gram), np.uint8)
        answers = dict(zip(judged["bucket"].to_pylist(), judged["data"].to_pylist()))
        for k, at in _dealt(bucket):
            state[at] = np.frombuffer(answers[k], np.uint8)
        whole, some = state == 2, np.flatnonzero(state == 1)
        doc, out = table["doc_id"].to_numpy(), []
        if whole.any():
            out.append((number % int(buckets), number, None, packed(begin[whole], (end - begin)[whole])))
        for k, at in _dealt(bucket[some]):
            at = some[at]
            size = end[at] - begin[at]
            span = np.repeat(begin[at] - np.cumsum(size) + size, size) + np.arange(size.sum())
            out.append((k, number, data[span].tobytes(), packed(doc[row[at]], begin[at], size)))
        return _rows(out, "bucket slice data more")

    def search(table: pa.Table) -> pa.Table:
        slices, texts, heads = (table[c].to_pylist() for c in ("slice", "data", "more"))
        out = [(s, h) for s, t, h in zip(slices, texts, heads) if t is None]
        sent = [(s, t, unpacked(h, 3)) for s, t, h in zip(slices, texts, heads) if t is not None]
        if sent:
            doc, start, size = np.concatenate([h for _, _, h in sent], axis=1)
            number = np.repeat([s for s, _, _ in sent], [h.shape[1] for _, _, h in sent])
            record, offset = earlier_passages(np.frombuffer(b"".join(t for _, t, _ in sent), np.uint8),
                                              np.cumsum(size) - size, size, doc)
            begin = start[record] + offset
            out += [(int(number[record[at[0]]]), packed(np.sort(begin[at]), np.full(len(at), WIDTH)))
                    for _, at in _dealt(number[record])]
        return _rows(out, "slice data")

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        table, data, starts = _texts(table)
        begin, size = np.concatenate([np.zeros((2, 0), np.int64), *(unpacked(d, 2) for d in found["data"].to_pylist())], axis=1)
        gone = covered(np.column_stack((begin, begin + size)), len(data))
        kept, removed = [], []
        for a, b in zip(starts, starts[1:]):
            edge = np.flatnonzero(np.diff(np.concatenate(([0], gone[a:b].view(np.int8), [0])))).reshape(-1, 2)
            removed.append(edge.tolist())
            kept.append(data[a:b][~gone[a:b]].tobytes())
        return pa.table([table["others"], pa.array(np.diff(starts)), pa.array(removed, pa.list_(pa.list_(pa.int64()))),
                         pa.array(kept, pa.binary())], ["others", "n_bytes", "spans", "kept"])

    judged = sliced.applyInArrow(send, "bucket long, slice long, data binary, more binary").groupBy("bucket").applyInArrow(
        judge, "bucket long, slice long, data binary")
    asked = sliced.cogroup(judged.groupBy("slice")).applyInArrow(follow, "bucket long, slice long, data binary, more binary")
    found = asked.groupBy("bucket").applyInArrow(search, "slice long, data binary")
    return sliced.cogroup(found.groupBy("slice")).applyInArrow(cut, schema).select("others.*", "n_bytes", "spans", "kept")
