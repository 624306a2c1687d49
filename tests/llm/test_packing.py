"""Packed windows hold every token id of every document once."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm import corpus
from trackflow.llm import packing


def _pieces(spark, rows, **options):
    return packing.pack(corpus.table(spark, rows), **options).collect()


def test_every_document_comes_back_whole(spark):
    rows = [*corpus.texts(), (900, "<|endoftext|> is plain text here"), (901, "don't  we'll x\u0085y\n\n z 12३ ½ é " * 9), (902, "𝒳𐍈​﻿  a")]
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode_special_tokens = True
    want = Counter((name, (*encoder.encode(t or "", add_special_tokens=False).ids, 0)) for name, t in rows)

    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in _pieces(spark, rows):
        ids = np.frombuffer(p.ids, "<u4")
        by_doc[p.doc_id, p.doc_tokens].append((p.start, tuple(ids.tolist())))
        by_sequence[p.sequence_id].append((p.offset, len(ids)))
    for (name, size), n in Counter((name, len(ids)) for name, ids in want.elements()).items():
        pieces = by_doc.pop((name, size))
        options = {ids for other, ids in want if other == name and len(ids) == size}
        covered = Counter()
        for start, ids in pieces:
            covered.update(range(start, start + len(ids)))
            assert any(o[start : start + len(ids)] == ids for o in options)
        assert covered == Counter(dict.fromkeys(range(size), n))
    assert not by_doc

    sizes = []
    for pieces in by_sequence.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        sizes.append(at)
    assert all(0 < s <= 1024 and s & (s - 1) == 0 for s in sizes)


def test_windows_hold_neighbours():
    """Two themes that alternate in the input are packed apart."""
    rng = np.random.default_rng(1)
    docs = [rng.integers(1 + 1000 * (i % 2), 200 + 1000 * (i % 2), 50).astype(np.uint32) for i in range(64)]
    done, rest = packing.fill(docs, 200, np.ones(2000), 50)
    assert len(done) == 16 and not rest
    mixed = sum(len({d % 2 for d, _, _ in row}) > 1 for row in done)
    assert mixed <= 1


def test_an_index_without_unused_documents():
    """The last seed of many has no one left to look for."""
    docs = [np.array([1, 2, 3 + i % 5], np.uint32) for i in range(100)]
    done, rest = packing.fill(docs, 7, np.ones(10), 3)
    assert len(done) == 42 and sum(n for _, _, n in rest) == 6
    index, used = packing.Index(docs, np.ones(10), 3), np.ones(100, bool)
    index.forget(used)
    assert list(index.neighbours(5, used)) == []


def test_all_shared_tokens_count():
    """The nearest document shares none of the seed's 30 rarest tokens, but all of its others."""
    seed, near = np.arange(300), np.arange(30, 300)
    others = [np.append(np.arange(k, k + 3), np.arange(1000 + 300 * k, 1250 + 300 * k)) for k in range(28)]
    others += [np.append(np.arange(30 + 27 * (k % 10), 57 + 27 * (k % 10)), np.arange(10000 + 300 * k, 10250 + 300 * k)) for k in range(50)]
    docs = [d.astype(np.uint32) for d in (seed, *others, near)]
    idf = np.where(np.arange(30000) < 30, 2.0, 1.0)
    done, _ = packing.fill(docs, 570, idf, 270)
    assert [d for d, _, _ in done[0]] == [0, len(docs) - 1]


def test_neighbours_meet_from_all_partitions(spark):
    """Groups of four related documents, far apart in the input and in more than one partition."""
    rng = random.Random(3)
    known = packing.tokenizer(os.environ["TOKENIZER_DIR"]).token_byte_values()
    words = [w.decode() for w in known if len(w) > 4 and w[:1] == b" " and w[1:].isalpha()]  # a token each
    themes = [rng.sample(words, 30) for _ in range(60)]
    rows = [(i, "".join(rng.choices(themes[i % 60], k=120))) for i in range(240)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        windows = defaultdict(set)
        for p in _pieces(spark, rows, window=512):
            windows[p.sequence_id].add(p.doc_id)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    beside = {d: {x for w in windows.values() if d in w for x in w} for d in range(240)}
    met = sum(any(x != d and x % 60 == d % 60 for x in beside[d]) for d in range(240))
    assert met > 200


def test_shards_hand_on_what_is_left(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 3000)
    rows = [(i, corpus.prose(random.Random(i), 150)) for i in range(40)]
    body = lambda batches: packing._packed(packing._tokens(batches, os.environ["TOKENIZER_DIR"], 256), 256, np.ones(1 << 16), 100)
    table = corpus.table(spark, rows).select("doc_id", "text").toArrow()
    monkeypatch.setattr(packing, "TaskContext", type("Context", (), {"get": staticmethod(lambda: type("Task", (), {"partitionId": lambda self: 3})())}))
    seen, windows = defaultdict(list), Counter()
    for batch in body(iter(table.to_batches())):
        for p in batch.to_pylist():
            seen[p["doc_id"]].append((p["start"], len(p["ids"]) // 4))
            windows[p["sequence_id"]] += len(p["ids"]) // 4
            size = p["doc_tokens"]
    assert len(seen) == 40
    for pieces in seen.values():
        at = 0
        for start, n in sorted(pieces):
            assert start == at
            at += n
    assert sum(n != 256 for n in windows.values()) <= 8 and size > 0


def test_empty_table(spark):
    assert _pieces(spark, []) == []
