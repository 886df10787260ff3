"""Removal of runs of lines that occurred before, by windows of three lines."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per three consecutive lines of a text: ``doc_id``, first line ``pos`` and 128-bit hash ``h1, h2``."""
    def window(i):
        lines = [F.get("lines", i + k) for k in range(WINDOW)]
        return F.struct(i.alias("pos"), F.xxhash64(*lines).alias("h1"), F.xxhash64(F.lit(1), *lines).alias("h2"))

    split = docs.where("text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.split("text", "\n").alias("lines"))
    split = split.where(F.size("lines") >= WINDOW)
    found = F.transform(F.sequence(F.lit(0), F.size("lines") - WINDOW), window)
    return split.select("doc_id", F.explode(found).alias("w")).select("doc_id", "w.*")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Per document, the first lines of its windows that occurred before, in order of ``doc_id`` and position."""
    windows = line_windows(docs)
    first = (windows.groupBy("h1", "h2")
             .agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    later = windows.join(first, ["h1", "h2"]).where("first <> struct(doc_id, pos)")
    return later.groupBy("doc_id").agg(F.collect_list("pos").alias("repeats"))


def _without(text: str | None, starts) -> tuple:
    """Text without the lines that the windows cover, with line counts and merged ``[first, last]`` spans."""
    if text is None:
        return None, 0, 0, []
    lines = text.split("\n")
    if starts is None:
        return text, len(lines), 0, []
    spans: list[list[int]] = []
    for s in sorted(int(x) for x in starts):
        if spans and s <= spans[-1][1] + 1:
            spans[-1][1] = s + WINDOW - 1
        else:
            spans.append([s, s + WINDOW - 1])
    kept, at = [], 0
    for a, b in spans:
        kept += lines[at:a]
        at = b + 1
    kept += lines[at:]
    return "\n".join(kept), len(lines), len(lines) - len(kept), spans


_CUT = "text string, n_lines long, n_removed long, spans array<array<int>>"


def _cut(text: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_without(t, r) for t, r in zip(text, repeats)],
                        columns=["text", "n_lines", "n_removed", "spans"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of three-line runs cut from ``text``.

    Of equal runs the one with the smallest ``(doc_id, line)`` counts as first;
    every line that a later one covers goes, also where runs overlap, and runs
    are judged on the input.  A removed line always stands at an earlier place
    too.  A text of fewer than three lines is left alone, a null text stays
    null, an empty one empty.  Adds ``n_lines``, ``n_removed`` and the removed
    ``spans`` of line numbers; these names are replaced if ``docs`` has them.
    """
    docs = docs.drop("n_lines", "n_removed", "spans")
    others = F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "text"]).alias("others")
    found = docs.select("doc_id", "text", others).join(repeated_windows(docs), "doc_id", "left")
    # Not deterministic, so that Spark does not cut every text once more for a filter on the result.
    without = F.pandas_udf(_cut, _CUT).asNondeterministic()
    cut = found.select("others", without("text", "repeats").alias("cut"))
    return cut.select(*[F.col("cut.text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns],
                      "cut.n_lines", "cut.n_removed", "cut.spans")
