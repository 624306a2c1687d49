"""Every stage of the corpus pipeline on odd rows, on none, and beside columns with its own names."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpus

#: Names that the stages use for columns of their own.
CLASHING = ["n_words", "n_removed", "rest", "score", "epoch", "component_id", "other_1"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with labels for made-up documents, of which every fifth holds an invented insult."""
    rng = random.Random(1)
    rows = corpus.texts(n=60)
    rows += [(1000 + i, corpus.prose(rng, 60, 400) + (" grobnak" if i % 5 == 0 else "")) for i in range(600)]
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(1000 + i, 1, int(i % 5 == 0)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = corpus.table(spark, rows).select("doc_id", "text", "lang", "source", "n_chars")
    docs = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in CLASHING])
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = stage(spark, docs, tables)
    assert found.dtypes == docs.dtypes
    rows = found.collect()
    same = lambda r: tuple(r)[:1] + tuple(r)[2:4] + tuple(r)[5:]
    before, after = Counter(map(same, docs.collect())), Counter(map(same, rows))
    assert after and set(after) <= set(before)
    if name == "toxicity":
        kept = {r.doc_id for r in rows}
        assert sum(i in kept for i in range(1000, 1600) if i % 5) > 460 and sum(i in kept for i in range(1000, 1600, 5)) < 20
    if name == "repeated_passages":
        assert after == before
    none = stage(spark, docs.limit(0), tables)
    assert none.dtypes == docs.dtypes and none.count() == 0


def test_whole_run(spark, tables):
    found = corpus_pipeline.run(spark, tables).collect()
    ends = {}
    for r in found:
        ends[r.sequence_id] = max(ends.get(r.sequence_id, 0), r.offset + r.length)
    assert sum(r.length for r in found) == sum(ends.values()) and max(ends.values()) <= 1024
