"""Runs of repeated words on made-up texts, against a search word by word."""

import hashlib

import numpy as np
import pytest

from eventide.llm import periodic_runs


def _runs(words, shortest, times):
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        for place in range(len(words) - period + 1):
            if place == len(words) - period or words[place] != words[place + period]:
                length = place - start + period
                if length >= max(shortest, times * period):
                    found.setdefault((start, length), period)
                start = place + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _texts():
    """Made-up texts of few different words, so that many stretches repeat, and odd ones."""
    rng = np.random.default_rng(7)
    texts = []
    for _ in range(120):
        words = []
        for _ in range(rng.integers(1, 8)):
            base = list(rng.choice(list("abcd")[:rng.integers(1, 5)], rng.integers(1, 9)))
            words += (base * int(rng.integers(1, 9)))[:rng.integers(1, 60)]
        texts.append(" ".join(words))
    return [*texts, None, "", " \t\n", "é é é é é é é é é", "same " * 3000, "\x0bx  x\rx x\nx x\tx ", "x " * 5]


@pytest.mark.parametrize("shortest,times", [(6, 4), (2, 2), (5, 3)])
def test_runs_equal_a_direct_search(spark, shortest, times):
    rows = [(k // 2, t, "other", 1) for k, t in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, runs int").repartition(3)
    want = []
    for doc, text, *_ in rows:
        words = [w for w in (text or "").translate({9: " ", 10: " ", 11: " ", 13: " "}).split(" ") if w]
        runs = _runs(words, shortest, times)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        want.append((doc, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed)
             for r in periodic_runs.find_runs(docs, shortest, times).collect()]
    assert sorted(found) == sorted(want)


def test_agreeing_places_in_the_grammar():
    rng = np.random.default_rng(1)
    text = np.concatenate(([90], np.tile(rng.integers(0, 2, 30), 12), [4] * 70, rng.integers(0, 3, 500), [91]))
    levels = periodic_runs.grammar(text)
    i, j = (rng.integers(1, len(text) - 1, 3000) for _ in range(2))
    i, j = i[i != j], j[i != j]
    for step in (1, -1):
        want = []
        for a, b in zip(i, j):
            n = 0
            while text[a + step * n] == text[b + step * n]:
                n += 1
            want.append(n)
        assert periodic_runs.common_length(levels, i, j, step).tolist() == want


def test_description_of_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b c c c c c c c c"), (2, "no runs here"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs.describe_runs(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1]) == (1, 2, 0, 8, 2, 4000, sha("0,8,2\n8,8,1\n"), sha("a b c"))
    assert tuple(found[2]) == (2, 0, None, None, None, None, sha(""), sha("no runs here"))
    assert tuple(found[3]) == (3, 0, None, None, None, None, sha(""), sha(""))
    assert periodic_runs.describe_runs(docs.limit(0)).count() == 0
