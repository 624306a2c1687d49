"""Budgets that flow down a tree, and the documents chosen for them."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from trackflow.llm import mixing

LEVELS = ["domain", "language", "source"]


def _budgets(spark, leaves, weights, tokens, epochs):
    table = spark.createDataFrame(leaves, "domain string, language string, source string, tokens long")
    return {tuple(r)[:3]: round(r.amount, 6) for r in mixing.budgets(table, LEVELS, weights, tokens, epochs).collect()}


def test_siblings_take_a_shortage_before_others(spark):
    leaves = [("web", "en", "a", 100), ("web", "en", "b", 1000), ("web", "de", "c", 1000), ("books", "en", "d", 1000)]
    weights = {"web": 0.5, "books": 0.5, "web/en": 0.8, "web/de": 0.2, "a": 0.5, "b": 0.5}
    found = _budgets(spark, leaves, weights, 1000, 1)
    # en gets 400 of 500: a can't give its 200, so b takes the rest; nothing leaves the branch.
    assert found == {("web", "en", "a"): 100, ("web", "en", "b"): 300, ("web", "de", "c"): 100, ("books", "en", "d"): 500}


def test_ancestors_take_what_no_sibling_can(spark):
    leaves = [("web", "en", "a", 100), ("web", "de", "c", 50), ("books", "en", "d", 1000)]
    found = _budgets(spark, leaves, {"web": 0.5, "books": 0.5}, 1000, 2)
    assert found == {("web", "en", "a"): 200, ("web", "de", "c"): 100, ("books", "en", "d"): 700}


def test_no_source_gives_more_than_it_has(spark):
    leaves = [("web", "en", "a", 100), ("books", "en", "d", 10)]
    assert _budgets(spark, leaves, {"web": 1.0, "books": 0.0}, 10_000, 3) == {("web", "en", "a"): 300, ("books", "en", "d"): 0}


def test_leaves_without_weight_are_no_capacity(spark):
    leaves = [("web", "en", "a", 1000), ("web", "en", "b", 100), ("books", "en", "d", 5000)]
    found = _budgets(spark, leaves, {"web": 0.5, "books": 0.5, "a": 0.0}, 2000, 1)
    assert found == {("web", "en", "a"): 0, ("web", "en", "b"): 100, ("books", "en", "d"): 1900}


@pytest.mark.parametrize("tokens", [None, 3000.0])
def test_each_source_gives_whole_epochs_and_a_prefix(spark, tokens):
    rows = [(i, t) for i, t in corpus.texts(n=240) if len(corpus.words(t)) < 1000]
    docs = corpus.table(spark, rows)
    levels = {"language": F.col("lang"), "source": F.col("source")}
    weights = {"source_0": 0.7, "source_1": 0.2, "source_2": 0.1}
    used = mixing.mix(docs, levels, weights, tokens)
    assert set(used.columns) == set(docs.columns)
    again = mixing.mix(docs.repartition(7), levels, weights, tokens)
    key = lambda r: (str(r.doc_id), str(r.text), r.row_id or "", r.bucket or 0, r.epoch)
    chosen = used.collect()
    assert sorted(map(key, chosen)) == sorted(map(key, again.collect()))

    size = lambda text: max(1, len(corpus.words(text)))
    total, given, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in docs.collect():
        leaf = r.lang or "", r.source or ""
        total[leaf] += size(r.text)
        largest[leaf] = max(largest[leaf], size(r.text))
    for r in chosen:
        given[r.lang or "", r.source or ""] += size(r.text)
    leaves = spark.createDataFrame([(*leaf, n) for leaf, n in total.items()], "language string, source string, tokens long")
    for r in mixing.budgets(leaves, ["language", "source"], weights, tokens, 2).collect():
        leaf = r.language, r.source
        assert r.amount - 3 * largest[leaf] <= given[leaf] <= r.amount + 1e-6


def test_empty_table(spark):
    assert mixing.mix(corpus.table(spark, []), {"source": F.col("source")}, {"source_0": 1.0}).count() == 0
