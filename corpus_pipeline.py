"""From raw documents to packed training sequences.

Toxic documents go, one of each group of near copies stays, passages that repeat across
documents are cut out, sources are mixed to their target shares, and what is left is packed.
Each stage's result is written as a table that the next one reads.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm import block_repeats, packing, queries, shingle_join, toxicity
from trackflow.session import scratch_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Columns that stages read or change; all others pass through them.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_columns(stage: Stage) -> Stage:
    """Other columns go through a stage under numbers, whatever their names are, and come back unchanged."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [c if c in DOCUMENT else f"other_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).select(*names).toDF(*docs.columns)

    return run_stage


@keeps_columns
def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network accepts.

    Null and empty texts are judged like any other, and repeated rows alike.
    """
    net = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, net, docs.columns).where("score < 0.5")


@keeps_columns
def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose word shingles overlap by 80% or more.

    Null and empty texts are like no other and stay; of repeated rows one stays.
    """
    return shingle_join.one_of_each(docs)


@keeps_columns
def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 35 words or more that occur twice.

    Null texts become empty ones.  Repeated rows count as one document.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    found = block_repeats.drop_repeated_passages(docs, rest=F.struct(*others) if others else None)
    return found.select("*", *["rest.*"] * bool(others), F.length("text").cast("long").alias("n_chars"))


@keeps_columns
def in_target_shares(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mixed to target shares; some are used twice.

    A null or empty text counts as one word.  Null languages and sources are groups of their own.
    """
    return queries.mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences, with their token ids.

    A null or empty text is one id, and each of repeated rows is packed.
    """
    pieces = packing.pack(docs)
    return queries.digests(pieces, "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("mixture", in_target_shares),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
