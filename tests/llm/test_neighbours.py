"""Nearest vectors against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from trackflow.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, rank int, part int, dim string"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, "s", None, 1, None) for i, v in rows], SCHEMA).repartition(3)


def _expected(rows, queries, k=5):
    whole = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = [math.floor(256 * float(np.float32(x))) for x in v]
    out = []
    for q in queries:
        if q in whole:
            found = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
            out += [(q, n, i, -s) for n, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [1, 1000])
def test_same_as_all_pairs(spark, spread, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 8)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=16) * spread).round(1).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(20)]  # ties
    rows += [(2000, None), (2050, []), (2100, [1.0, None] * 8), (2150, [math.nan] * 16), (2200, [math.inf] * 16), (2250, [0.0] * 16), (2300, [1.0, 2.0]), (2301, [-1.0, 2.0]), (None, [1.0] * 16), rows[50], rows[50]]
    table = _table(spark, rows)
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, found)) == _expected(rows, sorted({i for i, _ in rows if i is not None and i % 50 == 0}))


def test_few_and_no_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, 4.0]), (2, [-3.0, 4.0])]
    table = _table(spark, rows)
    assert sorted(map(tuple, neighbours.nearest(table, table.where("vec_id = 0")).collect())) == _expected(rows, [0])
    none = _table(spark, [])
    assert neighbours.nearest(none, none).count() == 0
