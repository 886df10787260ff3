"""Packing of tokenised documents into training sequences of bounded length."""

from __future__ import annotations

import functools
import json
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pieces packed together in one task; each such group leaves about one sequence partly empty.
GROUP_PIECES = 8192
# Parts into which byte-level pre-tokenisation cuts a text.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Token ids of texts under a byte-level ``tokenizer.json``; a special token in a text gets its own id.

    Its merges are ranked by id, so the vocabulary serves as the rank table of
    an encoder several times faster than the file's own library.  That encoder
    gives up on a run of about a million white-space characters; the library
    takes such texts.
    """

    def __init__(self, path: str):
        import tiktoken
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        byte_of = {chr(letter): b for b, letter in _byte_letters().items()}
        special = {t["content"]: t["id"] for t in described.get("added_tokens", ())}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items()
                 if token not in special}
        self.size = max(*ranks.values(), *special.values()) + 1
        core = tiktoken.Encoding("byte level", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens=special)
        self._core = functools.partial(core.encode, allowed_special="all")
        self._path = path

    @functools.cached_property
    def _library(self):
        from tokenizers import Tokenizer
        return Tokenizer.from_file(self._path)

    def encode(self, text: str) -> array:
        try:
            return array("I", self._core(text))
        except ValueError:
            return array("I", self._library.encode(text, add_special_tokens=False).ids)


@functools.cache
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(path)


def cut(n_ids: int, size: int) -> Iterator[tuple[int, int]]:
    """Start and length of each piece; all but the first are full."""
    first = n_ids if n_ids <= size else n_ids % size or size
    yield 0, first
    for start in range(first, n_ids, size):
        yield start, size


def tokenised_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece of every text with ``end_id`` after it."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "")
                ids.append(end_id)
                rows += [(doc, k, s, n, zlib.crc32(ids[s:s + n])) for k, (s, n) in enumerate(cut(len(ids), size))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select("doc_id", "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length under best-fit decreasing.

    A segment tree over remaining capacities tells which are open, so the
    tightest bin that still fits is found in logarithmic time.
    """
    width = 1 << size.bit_length()
    tree = [0] * (2 * width)
    bins: list[list[int]] = [[] for _ in range(size + 1)]

    def add(room: int, by: int) -> None:
        node = width + room
        while node:
            tree[node] += by
            node >>= 1

    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        node = width + need
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
            while 0 < node < width:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        if node:
            room = node - width
            target = bins[room].pop()
            add(room, -1)
        else:
            room, target = size, used
            used += 1
        where[i], offset[i] = target, size - room
        if room > need:
            bins[room - need].append(target)
            add(room - need, 1)
    return where, offset


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Every document's token pieces with the sequence and offset where each one lies.

    ``tokenizer`` is the path of a byte-level ``tokenizer.json``.  Texts get
    ``end_id`` after them, so a null or empty text is one token; texts beyond
    ``size`` tokens are cut into full pieces behind a first one that may be
    shorter.  Pieces are dealt at random to groups, each packed by best fit.
    """
    groups = max(1, -(-docs.count() // GROUP_PIECES))
    pieces = tokenised_pieces(docs, tokenizer, size, end_id)

    def place(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "piece"], ignore_index=True)
        where, offset = best_fit(part["length"].to_numpy(), size)
        return part.assign(sequence_id=(key[0] << 40) + where, offset=offset)

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("group")
    return pieces.groupBy(group).applyInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
