"""Secrets of every version against Python's regular expressions.  All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm import corpus
from trackflow.llm.secret_ledger import RULES, findings, scan


def _spans(text):
    out = []
    for number, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.at_least:
                out.append((m.start(), number, m.end(), rule.kind))
    return tuple(sorted(out))


def _rows():
    rng = random.Random(9)
    parts = [
        "password", "PassWd", "secret", "ToKeN", "apikey", "api_KEY", "=", ":", " ", "  ", '"', "'", "abcdefgh", "short", "x" * 9, "AKIA", "AKIAABCDEFGHIJKL", "AKIA0123",
        "0123456789abcdef" * 2, "deadbeef", "ABCDEF", "é", "🙂", "\n", "-----BEGIN RSA PRIVATE KEY-----", "eyJhbGciOiJI", ".", "eyJzdWIiOiIx", "SflKxwRJSM", "://me:hidden@", "ſecret", "toKen",
    ]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(1, 60)))) for i in range(400)]
    return corpus.texts(n=20) + rows + [(900, "secret=token:abcdefghij"), (901, "token==abcdefgh"), (904, "a eyJhbGciOiJI.eyJzdWIiOiIx.SflKxwRJSM"), (902, ("0123456789abcdef" * 2 + " ") * 3000), rows[3], rows[3], (903, rows[3][1])]


def _found(spark, rows, ledger, **options):
    found = findings(corpus.table(spark, rows), ledger, ["doc_id", "text"], **options).collect()
    return Counter((r.doc_id, r.text, tuple(map(tuple, r.secrets))) for r in found)


@pytest.fixture
def ledger(tmp_path):
    return str(tmp_path / "ledger")


def test_every_row_gets_its_findings(spark, ledger):
    rows = _rows()
    scan(corpus.table(spark, rows), ledger)
    want = Counter((i, t, _spans(t)) for i, t in rows)
    assert _found(spark, rows, ledger) == want
    assert {s[3] for _, _, spans in want for s in spans} == {r.kind for r in RULES}


def test_only_unseen_pairs_are_searched(spark, ledger):
    entries = lambda: Counter((bytes(r.blob), r.rule) for r in spark.read.parquet(ledger).collect())
    rows = _rows()
    scan(corpus.table(spark, rows[:200]), ledger)
    first = entries()
    assert set(first.values()) == {1} and len(first) == len({t or "" for _, t in rows[:200]}) * len(RULES)
    scan(corpus.table(spark, rows), ledger)
    both = entries()
    assert set(both.values()) == {1} and len(both) == len({t or "" for _, t in rows}) * len(RULES)

    wider = (replace(RULES[0], at_least=4, version=2), *RULES[1:])
    scan(corpus.table(spark, rows), ledger, wider)
    assert Counter(rule for _, rule in (entries() - both).elements()) == {"assign@2": len({t or "" for _, t in rows})}
    assert _found(spark, rows, ledger) == Counter((i, t, _spans(t)) for i, t in rows)
    later = _found(spark, rows, ledger, rules=wider)
    assert sum(len(k[2]) * n for k, n in later.items()) > sum(len(_spans(t)) for _, t in rows)


def test_a_repeated_scan_changes_nothing(spark, ledger, tmp_path):
    """Two scans that ran at the same time leave each entry twice."""
    rows = _rows()[-60:]
    scan(corpus.table(spark, rows), ledger)
    once = _found(spark, rows, ledger)
    spark.read.parquet(ledger).write.parquet(str(tmp_path / "other"))
    spark.read.parquet(str(tmp_path / "other")).write.mode("append").parquet(ledger)
    assert _found(spark, rows, ledger) == once


def test_unscanned_and_empty(spark, ledger):
    assert _found(spark, [], ledger) == Counter()
    scan(corpus.table(spark, []), ledger)
    assert _found(spark, [(1, "secret=abcdefgh1")], ledger) == Counter({(1, "secret=abcdefgh1", ()): 1})


def test_runs_in_the_jvm(spark, ledger):
    scan(corpus.table(spark, []), ledger)
    found = findings(corpus.table(spark, [(1, "a")]).select("doc_id", "text"), ledger, ["doc_id"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
