"""Periodic runs against a direct search for every period."""

from __future__ import annotations

import random

from tests.llm import corpus
from trackflow.llm.periodic_runs import collapse_runs


def _runs(words):
    """Maximal stretches in which words ``q`` apart are equal, for each q; only with their smallest period."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def _collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return [w for i, w in enumerate(words) if i not in gone]


def _rows():
    rng = random.Random(2)
    rows = [(i, t) for i, t in corpus.texts(n=30) if len(t or "") < 20000]
    for i in range(300):
        letters = "ab" if i % 2 else "abcdef"
        words = [rng.choice(letters) for _ in range(rng.randrange(80))]
        for _ in range(rng.randrange(3)):
            part = words[rng.randrange(len(words) + 1) :][: rng.randrange(1, 40)] or ["x"]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (part * 9)[: int(len(part) * rng.uniform(2, 7))]
        rows.append((1000 + i, rng.choice([" ", "\n", " \t "]).join(words)))
    halves = ["0"]
    for _ in range(9):  # a sequence without cubes that defeats weak rolling hashes
        halves += ["1" if w == "0" else "0" for w in halves]
    period = [f"w{k}" for k in range(701)]
    return rows + [(2000, " ".join(halves)), (2001, " ".join(period * 4 + period[:5])), (2002, " ".join((period * 4)[:-1])), (2003, "é " * 6), (2004, " x" * 5)]


def test_all_runs_are_found(spark):
    rows = _rows()
    want = {}
    for name, body in rows:
        words = corpus.words(body)
        runs = _runs(words)
        want.setdefault((name, len(words), tuple(runs), " ".join(_collapsed(words, runs))), []).append(1)
    got = {}
    for r in collapse_runs(corpus.table(spark, rows)).collect():
        got.setdefault((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), " ".join(corpus.words(r.text))), []).append(1)
    assert got == want
    assert sum(len(k[2]) for k in want) > 300


def test_texts_without_runs_keep_their_layout(spark):
    rows = [(1, " a\n\nb  c "), (2, ""), (3, None)]
    found = {r.doc_id: r.text for r in collapse_runs(corpus.table(spark, rows)).collect()}
    assert found == {1: " a\n\nb  c ", 2: "", 3: ""}


def test_empty_table(spark):
    assert collapse_runs(corpus.table(spark, [])).collect() == []
