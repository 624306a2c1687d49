"""Labelled samples for training on the driver, and the optimiser the models share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow.llm import text

#: One in so many documents, by a checksum of its id, is held out: its label is never read.
FOLDS = 5


def fold() -> F.Column:
    """0 for held-out documents, else 1 to 4; a null id counts as held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS, F.lit(0)).cast("int")


def labelled(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Up to ``rows`` labelled documents that aren't held out: doc_id, text, lang, label, fold.

    The sample is the rows with the smallest hashes of their id, so it is the same every
    time and doesn't depend on how the tables are stored.  Of contradicting labels the
    larger one is taken; rows with repeated ids all return (see :func:`one_each`).
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = known.where(F.col("label").isNotNull() & (fold() != 0)).groupBy("doc_id").agg(F.max("label").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)  # bounded, so it can be broadcast
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"))
    return texts.join(F.broadcast(known), "doc_id").withColumn("fold", fold())


def one_each(sample: DataFrame, *keys: str, first: str) -> dict[str, list]:
    """The columns of a sample on the driver: one row per key, with the smallest ``first``, in order of keys."""
    rest = [first, *(c for c in sample.columns if c not in (first, *keys))]
    rows = sample.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("row")).select(*keys, "row.*").toArrow()
    return rows.sort_by([(k, "ascending") for k in keys]).to_pydict()


def scored(docs: DataFrame, judge: Callable[[np.ndarray, np.ndarray], np.ndarray], carry: list[str] | None = None) -> DataFrame:
    """Add ``score``, which ``judge`` finds from the bytes and bounds of texts, to some columns."""
    carry = [c for c in (["doc_id"] if carry is None else carry) if c != "score"]
    rows = docs.select(*carry, F.col("text").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [judge(data, bounds) for _, data, bounds in text.pieces(*text.texts(batch.column(len(carry))))]
            columns = [*batch.columns[:-1], pa.array(np.concatenate([np.zeros(0), *scores]))]
            yield pa.RecordBatch.from_arrays(columns, names=[*carry, "score"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:-1], T.StructField("score", T.DoubleType())]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class Adam:
    """Adam over a list of arrays, which it changes in place."""

    def __init__(self, params: list[np.ndarray], rate: float):
        self.params, self.rate, self.step = params, rate, 0
        self.mean, self.square = ([np.zeros_like(p) for p in params] for _ in range(2))

    def update(self, grads: list[np.ndarray]) -> None:
        self.step += 1
        fix = np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for p, g, m, s in zip(self.params, grads, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= self.rate * fix * m / (np.sqrt(s) + 1e-8)
