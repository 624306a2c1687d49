"""Nearest sets against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from trackflow.operators import similar_sets
from trackflow.operators.similar_sets import nearest_sets


def _nearest(sets, k):
    out = set()
    for name, own in sets.items():
        near = sorted((-len(own & s) / len(own | s), other, len(own & s)) for other, s in sets.items() if other != name and own & s)
        out |= {(name, rank, other, shared, -similarity) for rank, (similarity, other, shared) in enumerate(near[:k], 1)}
    return out


def _sets(seed):
    """Sets of songs with a very common one, groups of equal and of nearly equal sets, and odd ones."""
    rng = random.Random(seed)
    sets = {f"p{i:03}": {f"s{int(400 * rng.random() ** 3)}" for _ in range(rng.randrange(1, 30))} for i in range(150)}
    sets |= {f"same{i:02}": {"s1", "x", "y"} for i in range(25)}
    sets |= {f"near{i:02}": {f"z{j}" for j in range(20) if j != i % 20} for i in range(30)}
    for i, s in enumerate(sets.values()):
        if i % 10:
            s.add("everywhere")
    return sets | {"only": {"everywhere"}, "too": {"everywhere"}, "alone": {"nobody else's"}, "none": set()}


@pytest.mark.parametrize("seed, k, first", [(1, 10, 20), (2, 3, 1), (3, 1, 20)])
def test_equal_to_comparing_all_pairs(spark, monkeypatch, seed, k, first):
    monkeypatch.setattr(similar_sets, "FIRST_SETS", first)
    sets = _sets(seed)
    rows = spark.createDataFrame([(name, list(s)) for name, s in sets.items()], "id string, members array<string>")
    found = nearest_sets(rows, k).collect()
    assert {tuple(r) for r in found} == _nearest(sets, k) and len(found) == len(set(found))


def test_no_sets(spark):
    assert nearest_sets(spark.createDataFrame([], "id string, members array<string>"), 5).collect() == []


def test_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", 60)
    sets = _sets(4)
    rows = spark.createDataFrame([(name, list(s)) for name, s in sets.items()], "id string, members array<string>")
    assert {tuple(r) for r in nearest_sets(rows, 5).collect()} == _nearest(sets, 5)
