"""Rule counts against direct counting, and verdicts on texts of known kind."""

from __future__ import annotations

import random
from collections import Counter

from tests.llm import corpus
from trackflow.llm.compression_rules import compression_rules


def _counts(text):
    text = text or ""
    w = corpus.words(text)
    seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    repeated = {j for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if corpus.words(line)]
    failed = len(w) < 20 or 100 * len(repeated) > 30 * len(w)
    return len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_of_odd_documents(spark):
    rows = [*corpus.texts(), (800, "a b\n\na b\n \na b \nc"), (801, "#1 $ <x> | & % * \n#1"), (802, "\na\n\na"), (803, "a\r\nb\r\na\r\n")]
    found = compression_rules(corpus.table(spark, rows)).collect()
    assert Counter(tuple(r)[:7] for r in found) == Counter((i, *_counts(t)) for i, t in rows)
    assert not any(r.kept and r.base_failed for r in found)


def test_repetition_and_noise_fail_and_prose_stays(spark):
    rng = random.Random(9)
    letters = "etaoinshrdlucmfwypvbgk"
    lexicon = ["".join(rng.choices(letters, range(22, 0, -1), k=rng.randrange(2, 9))) for _ in range(4000)]
    prose = lambda n: " ".join(lexicon[int(4000 * rng.random() ** 2)] for _ in range(n))
    noise = lambda n: "".join(chr(rng.randrange(33, 127)) + " " * (rng.random() < 0.05) for _ in range(n))
    line = prose(12)
    good = [(i, prose(n)) for i, n in enumerate((60, 150, 500, 1500, 6000))]
    # The same sentence with a counter: no 8-word window repeats, but all of it is one pattern.
    padded = [(10 + i, " ".join(f"{w} {k}" if j % 6 == 5 else w for k in range(n) for j, w in enumerate(line.split(" ")))) for i, n in enumerate((40, 400))]
    noisy = [(20 + i, noise(n)) for i, n in enumerate((2000, 9000))]
    kept = {r.doc_id for r in compression_rules(corpus.table(spark, good + padded + noisy)).collect() if r.kept}
    assert kept == {i for i, _ in good}


def test_noise_after_the_last_full_chunk_counts(spark):
    rng = random.Random(4)
    letters = "etaoinshrdlucmfwypvbgk"
    lexicon = ["".join(rng.choices(letters, range(22, 0, -1), k=rng.randrange(2, 9))) for _ in range(4000)]
    prose = " ".join(lexicon[int(4000 * rng.random() ** 2)] for _ in range(3000))
    noise = "".join(chr(rng.randrange(33, 127)) + " " * (rng.random() < 0.05) for _ in range(4000))[:3900]  # made up for the test
    rows = [(1, prose[:8100]), (2, prose[:4100] + noise)]
    found = {r.doc_id: r for r in compression_rules(corpus.table(spark, rows)).collect()}
    assert found[1].kept and found[1].n_chunks == 2
    assert not found[2].kept and not found[2].base_failed and found[2].bad_chunks == 1


def test_empty_table(spark):
    assert compression_rules(corpus.table(spark, [])).count() == 0
