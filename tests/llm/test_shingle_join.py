"""Groups of near copies against comparing every two documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import corpus
from trackflow.llm import shingle_join

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _shingles(text, k=5):
    w = corpus.words((text or "").translate(LOWER))
    return {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def _groups(rows, percent=80):
    sets = [_shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (name, _), g in zip(rows, group):
        least[g] = min((x for x in (least.get(g), name) if x is not None), default=None)
    return Counter((name, len(s), least[g]) for (name, _), s, g in zip(rows, sets, group))


def test_groups_of_odd_documents(spark):
    rows = corpus.texts()
    found = shingle_join.similar_groups(corpus.table(spark, rows)).collect()
    assert Counter(map(tuple, found)) == _groups(rows)


def test_groups_are_joined_without_broadcasts(spark):
    found = shingle_join.similar_groups(corpus.table(spark, corpus.texts()))
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("seed", [1, 2])
def test_pairs_around_the_threshold(spark, seed):
    """Copies of all sizes with just so many changed words that similarities lie around 0.8."""
    rng = random.Random(seed)
    rows = []
    for size in (5, 6, 9, 12, 14, 20, 33, 50, 90, 150, 210, 260, 400, 700):
        for _ in range(3):
            base = corpus.prose(rng, size, 10**6).split(" ")
            rows.append((len(rows), " ".join(base)))
            for _ in range(3):
                copy = base[: rng.randrange(int(size * 0.78), size + 1)]
                for _ in range(rng.randrange(0, 2 + size // 45)):
                    copy[rng.randrange(len(copy))] = str(rng.random())
                rows.append((len(rows), " ".join(copy)))
    found = shingle_join.similar_groups(corpus.table(spark, rows)).collect()
    assert Counter(map(tuple, found)) == _groups(rows)


def test_chains_of_links_in_several_blocks(spark, monkeypatch):
    """Each text is linked with the next one only, and the group is larger than a block."""
    monkeypatch.setattr(shingle_join, "BLOCK", 8)
    base = corpus.prose(random.Random(3), 300, 10**6).split(" ")
    rows = [(i, " ".join(base[5 * i : 5 * i + 60])) for i in range(40)]
    found = shingle_join.similar_groups(corpus.table(spark, rows)).collect()
    assert Counter(map(tuple, found)) == _groups(rows)


def test_one_row_of_each_group_stays_whole(spark):
    rows = corpus.texts()
    docs = corpus.table(spark, rows)
    kept = shingle_join.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    firsts = {g for _, n, g in _groups(rows) if n}
    empty = {name for name, t in rows if not corpus.words(t)}
    assert set(ids) == firsts | empty and max(ids.values()) == 1


def test_empty_table(spark):
    assert shingle_join.similar_groups(corpus.table(spark, [])).count() == 0
    assert shingle_join.one_of_each(corpus.table(spark, [])).count() == 0


def test_signatures_meet_for_all_similar_sets():
    """Sets at exactly the threshold share at least as many signatures as both sides need."""
    rng = np.random.default_rng(4)
    for size in range(4, 400, 7):
        extra = int(size * 0.2 / 0.8)
        h = np.unique(rng.integers(0, 2**63, size + extra, dtype=np.uint64))
        a, b = np.sort(rng.permutation(h)[:size]), h
        signs = []
        for s in (a, b):
            signs.append([set(sig.tolist()) for sig, _, _ in shingle_join.signatures(s, np.array([0, len(s)]), 0.8)])
        assert any(x & y for x in signs[0] for y in signs[1])
