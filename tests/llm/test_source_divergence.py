"""Shares of terms per source on made-up texts, against plain arithmetic over all terms."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventide.llm import source_divergence

WORDS = ["river", "Stone", "É", "é", "ÉA", "market's", "x9y", "garden", "copper", "ünder", "harbor", "a", "b", "c"]


def _rows():
    """Made-up documents of a few sources; some have no terms, no text, no language or no source."""
    rng = np.random.default_rng(3)
    rows = []
    for k in range(160):
        lang, source = ["en", "de", None, "x\x01y"][k % 7 % 4], [f"s{k % 5}", None, "Z", "ä"][k % 11 % 4]
        use = rng.permutation(len(WORDS))[:6]
        rows.append((k // 2, " ".join(np.array(WORDS)[rng.choice(use, rng.integers(0, 40))]), lang, source))
    return [*rows, (1, None, "en", "empty"), (2, "12 3", "en", "digits"), (3, "river", "fr", "one"), (4, "", "fr", "two")]


def _audit(rows, least, top):
    docs = [(la or "", so or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
            for _, t, la, so in rows]
    seen, count, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, terms in docs:
        seen[lang].update(set(terms))
        groups[lang].add(source)
        count[lang, source].update(terms)
        count[lang, None].update(terms)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= least]
        share = {}
        for source in [*sources, None]:
            own = count[lang, source]
            total = sum(own[t] for t in kept)
            share[source] = {t: 1 + 10**9 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for source in sources:
            mine = share[source]
            pairs = [(sum(abs(mine[t] - share[o][t]) for t in kept), o) for o in sources - {source}]
            terms = [(mine[t] - share[None][t], t) for t in kept if count[lang, source][t] and mine[t] > share[None][t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(found[:last])]
    return out


@pytest.mark.parametrize("least,top", [(3, 4), (12, 50), (500, 50)])
def test_audit_equals_sums_over_all_terms(spark, least, top):
    docs = spark.createDataFrame([(*r, 1, "w") for r in _rows()],
                                 "doc_id long, text string, lang string, source string, count int, term string").repartition(3)
    found = [tuple(r) for r in source_divergence.audit_sources(docs, least, top).collect()]
    assert sorted(found) == sorted(_audit(_rows(), least, top))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert source_divergence.audit_sources(docs).count() == 0
