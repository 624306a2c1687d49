"""Small made-up documents for the tests, with the odd rows that real corpora hold."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Extra columns carry names that the operators use for their own columns.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_id string, bucket int, score string, epoch string, component long"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def prose(rng: random.Random, n: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n))


def texts(seed: int = 5, n: int = 60) -> list[tuple[int | None, str | None]]:
    """(id, text) rows: prose, near and exact copies, shared passages, one long text, and odd ones."""
    rng = random.Random(seed)
    rows: list[tuple[int | None, str | None]] = []
    passage = prose(rng, 60)
    for i in range(n):
        kind = i % 6
        if kind == 1:
            copy = rows[-1][1].split(" ")
            copy[rng.randrange(len(copy))] = "changed"
            rows.append((i, " ".join(copy)))
        elif kind == 2:
            rows.append((i, prose(rng, 30) + "\n" + passage + "\t" + prose(rng, 30)))
        elif kind == 3:
            rows.append((i, rows[-3][1]))
        else:
            rows.append((i, prose(rng, rng.randrange(1, 400))))
    long = prose(rng, 20000)
    rows += [
        (n, None), (n + 1, ""), (n + 2, " \t\n"), (n + 3, "one"), (n + 4, "One"), (n + 5, "one two  three"), (n + 6, long), (n + 7, long + " end"),
        (n + 8, "ab " * 500), (n + 9, "a" * 5000), (n + 10, "é ü x   漢字 🙂 " * 40), (n + 11, "x\r\n\r\nWARC/1.1\r\ny"),
        rows[0], rows[0], (None, rows[4][1]), (None, None),
    ]
    return rows


def table(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    full = [(i, t, None if k % 7 == 0 else "en", None if k % 11 == 0 else f"source_{k % 3}", len(t or ""), None, k, "s", None, k) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA).repartition(4)
