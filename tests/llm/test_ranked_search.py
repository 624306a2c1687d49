"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tests.llm import corpus
from trackflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _ranked(rows, items, k):
    docs = [(name, Counter(t)) for name, t in ((i, _terms(t)) for i, t in rows) if t]
    n, total = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    asked = {}
    for name, text in items:
        asked.setdefault(name, set()).update(_terms(text))
    out = []
    for item, terms in asked.items():
        scores = []
        for name, c in docs:
            m = 100 - 50 + (50 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            if score > 0:
                scores.append((-score, name is not None, name or 0))
        out += [(item, rank, name if there else None, -score) for rank, (score, there, name) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


def _case():
    rng = random.Random(4)
    rows = corpus.texts(n=120)
    items = [(i, corpus.prose(rng, rng.randrange(1, 40))) for i in range(40)]
    items += [(40, None), (41, ""), (42, "nowhere-to-be-found"), (43, "W1 w1, É; x 漢字🙂"), (None, "w5 w9"), (3, "w100 w2000"), items[5], items[5]]
    return rows, items


@pytest.mark.parametrize("k, terms, stretch", [(5, 1 << 20, 1 << 22), (50, 300, 1000), (1, 1 << 20, 200), (1000, 1 << 20, 500)])
def test_ranks_equal_scoring_everything(spark, monkeypatch, k, terms, stretch):
    monkeypatch.setattr(ranked_search, "TERMS", terms)
    rows, items = _case()
    # The functions that run in tasks are shipped with the module's names as they were imported there.
    rank = ranked_search._ranked
    monkeypatch.setattr(ranked_search, "STRETCH", stretch)
    assert rank.__globals__["STRETCH"] == stretch
    found = ranked_search.search(corpus.table(spark, rows), corpus.table(spark, items).withColumnRenamed("doc_id", "item_id"), k)
    assert Counter(map(tuple, found.collect())) == _ranked(rows, items, k)


def test_few_accumulators_lose_nothing():
    """Stretches of a task hand on the score that new documents have to reach."""
    import numpy as np

    rng = np.random.default_rng(7)
    terms = 60
    found = [np.unique(np.minimum(rng.geometric(0.08, 25), terms) - 1).astype(np.uint32) for _ in range(3000)]
    counts = [rng.integers(1, 4, len(f)).astype(np.uint32) for f in found]
    sizes = np.array([int(c.sum()) + 5 for c in counts])
    names = rng.permutation(3000).astype(np.int64)
    df = np.bincount(np.concatenate(found), minlength=terms)
    weight = np.floor(1000 * np.log(6002 / (2 * df + 1))).astype(np.int64)
    whole = ranked_search.Stretch(names, sizes, found, np.concatenate(counts), 3000, int(sizes.sum()), terms)
    for _ in range(50):
        asked = rng.choice(terms, 12, replace=False)
        asked = asked[np.argsort(df[asked])]
        score = np.zeros(3000, np.int64)
        for t in asked:
            span = slice(whole.edges[t], whole.edges[t + 1])
            score[whole.doc[span]] += weight[t] * whole.share[span]
        order = np.lexsort((whole.names, -score))[:10]
        for floor in (0, int(score[order[-1]])):
            name, best = whole.best(asked, weight[asked], 10, floor)
            assert name.tolist() == whole.names[order].tolist() and best.tolist() == score[order].tolist()


def test_empty_tables(spark):
    rows, items = _case()
    docs, asked = corpus.table(spark, rows[:5]), corpus.table(spark, items).withColumnRenamed("doc_id", "item_id")
    assert ranked_search.search(docs.limit(0), asked).collect() == []
    assert ranked_search.search(docs, asked.limit(0)).collect() == []
