"""The corpus operators over whole tables, each result reduced to one digest row per item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm import (
    block_repeats,
    compression_rules,
    learning,
    mixing,
    neighbours,
    packing,
    periodic_runs,
    phrase_repeats,
    quality,
    ranked_search,
    secret_ledger,
    shingle_join,
    toxicity,
    web_archive,
)
from trackflow.session import scratch_dir

#: Target shares of languages, and of the general sources within each language.
MIXTURE = {"general": 0.6, "special": 0.4, "en": 0.55, "de": 0.17, "fr": 0.16, "es": 0.12}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_byte_removal(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without strings of 100 bytes that occurred before."""
    found = phrase_repeats.drop_repeated_bytes(_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without passages of 35 words that occur twice, its words joined by one space."""
    found = block_repeats.drop_repeated_passages(_table(spark, root, "documents"))
    words = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def compression_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and compression verdict of each document."""
    return compression_rules.compression_rules(_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document by a model of trusted and unlabelled texts."""
    docs = _table(spark, root, "documents")
    found = quality.score(docs, quality.fit(docs, _table(spark, root, "labels")))
    return found.select("doc_id", (learning.fold() == 0).alias("held_out"), "score", (F.col("score") >= quality.PASS).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document by a convolutional network."""
    docs = _table(spark, root, "documents")
    found = toxicity.score(docs, toxicity.fit(docs, _table(spark, root, "labels")))
    return found.select("doc_id", (learning.fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def digests(pieces: DataFrame, *more: str) -> DataFrame:
    """Pieces of packed sequences with a checksum of their ids, and ``more`` of their columns."""
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", *more)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which part of which document lies where in the training sequences."""
    return digests(packing.pack(_table(spark, root, "documents")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages as read back from the WARC files they were written to."""
    path = scratch_dir(spark, "archives")
    web_archive.write_archives(_table(spark, root, "pages"), path)
    return web_archive.read_archives(spark, path)


def mixed(docs: DataFrame) -> DataFrame:
    """Documents in the proportions of MIXTURE, as many words as there are."""
    number = F.regexp_extract("source", r"(\d+)$", 1).try_cast("int")
    levels = {"domain": F.when(number < 10, "general").otherwise("special"), "language": F.col("lang"), "source": F.col("source")}
    return mixing.mix(docs, levels, MIXTURE)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are used in the mixture, and in which epochs."""
    return mixed(_table(spark, root, "documents")).select("doc_id", "lang", "source", "epoch", mixing.words().alias("tokens"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.similar_groups(_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds what looks like a secret."""
    docs, ledger = _table(spark, root, "documents"), scratch_dir(spark, "secrets")
    secret_ledger.scan(docs, ledger)
    found = secret_ledger.findings(docs, ledger, ["doc_id"])

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    basic = [rule.kind for rule in secret_ledger.RULES[:3]]
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    return found.select("doc_id", *counts, F.sha2(listed(of(*basic)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the most repeated one, and digests of all and of what stays."""
    found = periodic_runs.collapse_runs(docs)

    def more_often(best: Column, run: Column) -> Column:
        """Runs come by start, then period, so the first of equal ones stays."""
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    words = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    best = found.withColumn("best", F.reduce("runs", none, more_often))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*", F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(words, 256).alias("collapsed_sha256"),
    )
