"""Both text classifiers on made-up texts: held-out accuracy, and defined scores for odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm import corpus
from trackflow.llm import learning, quality, toxicity

LABELS = "doc_id long, quality int, toxic int, score int"


def _documents(rng, n):
    """Invented filler, where made-up insults mark toxic texts and junk characters bad ones."""
    rows, labels = [], []
    for i in range(n):
        body = corpus.prose(rng, rng.randrange(20, 200), 400).replace("w", "word").split(" ")
        body = ["".join(chr(97 + int(c)) if c.isdigit() else c for c in w) for w in body]
        toxic, bad = rng.random() < 0.2, rng.random() < 0.4
        if toxic:
            body[rng.randrange(len(body))] = rng.choice(["grobnak", "vilfurt", "snarzle"])
        if bad:
            body = [w if rng.random() < 0.5 else rng.choice(["$$$", "###", "||", "1234", "<<>>"]) for w in body]
        rows.append((i, " ".join(body)))
        labels.append((i, int(not bad), int(toxic), None))
    return rows, labels


@pytest.fixture(scope="module")
def made_up(spark):
    rows, labels = _documents(random.Random(8), 1500)
    odd = [(9000, None), (9001, ""), (9002, " \n"), (9003, "漢字" * 4000), (9004, "a b " * 50000), (None, "no id"), (9005, "x"), rows[0]]
    marks = [*labels, (9000, None, None, None), (None, 1, 1, None), labels[0], (123456, 1, 0, None)]
    return corpus.table(spark, rows + odd), spark.createDataFrame(marks, LABELS), {i: (q, t) for i, q, t, _ in labels}


def _held_out(found, known, at):
    rows = [(r.score, known[r.doc_id][at]) for r in found if r.doc_id in known and r.held_out]
    assert len(rows) > 200
    return rows


@pytest.mark.parametrize(("model", "at", "cut"), [(toxicity, 1, 0.5), (quality, 0, quality.PASS)])
def test_held_out_accuracy_and_odd_rows(made_up, model, at, cut):
    docs, labels, known = made_up
    found = model.score(docs, model.fit(docs, labels)).withColumn("held_out", learning.fold() == 0).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    rows = _held_out(found, known, at)
    assert sum((s >= cut) == (y > 0) for s, y in rows) > 0.93 * len(rows)
    by_id = {r.doc_id: r.score for r in found}
    assert by_id[9000] == by_id[9001]


@pytest.mark.parametrize("model", [toxicity, quality])
def test_without_rows_or_labels(spark, made_up, model):
    docs, labels, _ = made_up
    none, few = corpus.table(spark, []), corpus.table(spark, corpus.texts(n=12))
    assert model.score(none, model.fit(none, labels)).count() == 0
    found = model.score(few, model.fit(few, labels.limit(0))).collect()
    assert len(found) == few.count() and len({r.score for r in found}) == 1


def test_quality_from_trusted_texts_alone(made_up):
    docs, labels, known = made_up
    found = quality.score(docs, quality.fit(docs, labels.where("quality = 1"))).withColumn("held_out", learning.fold() == 0).collect()
    rows = _held_out(found, known, 0)
    good, bad = ([s for s, y in rows if y == want] for want in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) > 0.95 * len(good) * len(bad)


@pytest.mark.parametrize("share", [0.2, 0.6, 0.9])
def test_share_of_good_texts(share):
    rng = np.random.default_rng(3)
    good = rng.normal(1, 1, (2000, 6))
    mixed = np.where(rng.random((4000, 1)) < share, rng.normal(1, 1, (4000, 6)), rng.normal(-1, 1, (4000, 6)))
    assert abs(quality.share_of_good(good, mixed) - share) < 0.07
