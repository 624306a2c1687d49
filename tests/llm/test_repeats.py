"""Repeated passages and byte strings against direct counting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from tests.llm import corpus
from trackflow.llm import queries
from trackflow.llm.block_repeats import drop_repeated_passages
from trackflow.llm.phrase_repeats import drop_repeated_bytes


def _distinct(rows):
    """Rows equal in id and text are one document."""
    return list(dict.fromkeys(rows))


def _without_passages(rows, window):
    lists = {row: corpus.words(row[1]) for row in _distinct(rows)}
    seen = Counter(tuple(w[i : i + window]) for w in lists.values() for i in range(len(w) - window + 1))
    out = Counter()
    for row in rows:
        w = lists[row]
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out[row[0], _cut(row[1] or "", gone), len(w), len(gone)] += 1
    return out


def _cut(text, gone):
    """The text as it was, without the words at some places; the longer gap beside each hole stays."""
    gaps, left = corpus.WORD.split(text), corpus.words(text)
    if gone and len(gone) == len(left):
        return ""
    out, hole = "", [gaps[0]]
    for j, word in enumerate(left):
        if j in gone:
            hole.append(gaps[j + 1])
        else:
            ends = (hole[0], hole[-1])
            out += (ends[0] if not out or len(ends[0]) > len(ends[1]) else ends[1]) + word
            hole = [gaps[j + 1]]
    return out + hole[-1]


def test_passages_go_with_all_their_copies(spark):
    rows = corpus.texts()
    found = drop_repeated_passages(corpus.table(spark, rows)).select("doc_id", "text", "n_words", "n_removed").collect()
    assert Counter(map(tuple, found)) == _without_passages(rows, 35)


def test_passages_of_other_lengths(spark):
    rows = corpus.texts(seed=6, n=24)
    for window in (2, 7):
        found = drop_repeated_passages(corpus.table(spark, rows), window).select("doc_id", "text", "n_words", "n_removed").collect()
        assert Counter(map(tuple, found)) == _without_passages(rows, window)


def test_layout_stays(spark):
    passage = corpus.prose(random.Random(2), 40)
    rows = [(1, "def f():\n\n    return  1\n"), (2, f"  One\n\n{passage}\n\n\tTwo  three\n"), (3, f"Four\n\n{passage}\n"), (4, f"{passage}\n"), (5, f"Five\n\n{passage} six")]
    found = {r.doc_id: r.text for r in drop_repeated_passages(corpus.table(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "  One\n\n\tTwo  three\n", 3: "Four\n", 4: "", 5: "Five\n\nsix"}


def test_digests_are_of_words_joined_by_one_space(spark, tmp_path):
    rows = corpus.texts()
    corpus.table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    want = Counter()
    for (name, text, n, removed), k in _without_passages(rows, 35).items():
        want[name, n, removed, hashlib.sha256(" ".join(corpus.words(text)).encode()).hexdigest()] += k
    assert Counter(map(tuple, queries.repeated_passage_removal(spark, str(tmp_path)).collect())) == want


def _without_bytes(rows, length):
    order = sorted(_distinct(rows), key=lambda r: (-1 if r[0] is None else r[0]))
    seen, kept = set(), {}
    for row in order:
        body = (row[1] or "").encode()
        gone = bytearray(len(body))
        for i in range(len(body) - length + 1):
            part = body[i : i + length]
            if part in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(part)
        left = bytes(b for b, g in zip(body, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept[row] = (row[0], left, len(body), sum(gone), spans)
    return Counter(kept[row] for row in rows)


def test_later_copies_of_byte_strings_go(spark):
    rows = [r for r in corpus.texts() if r[0] is not None]
    found = drop_repeated_bytes(corpus.table(spark, rows)).select("doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert Counter((r[0], bytes(r[1]), *r[2:]) for r in found) == _without_bytes(rows, 100)


def test_strings_at_every_distance(spark):
    """Periodic and overlapping repeats inside one text, and copies that begin or end with it."""
    base = corpus.prose(random.Random(1), 200)
    rows = [(1, "a" * 99), (2, "a" * 100), (3, "a" * 350), (4, base), (5, base[40:141]), (6, base[300:] + base[:300]), (7, "xyz" * 120), (8, base + base), (None, base[:150])]
    found = drop_repeated_bytes(corpus.table(spark, rows)).select("doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert Counter((r[0], bytes(r[1]), *r[2:]) for r in found) == _without_bytes(rows, 100)


def test_empty_tables(spark):
    none = corpus.table(spark, [])
    assert drop_repeated_passages(none).count() == 0
    assert drop_repeated_bytes(none).count() == 0
