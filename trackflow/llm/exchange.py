"""Shuffling hashes as packed arrays.

Finding equal hashes over a whole corpus needs every hash in the task that owns its
range.  One row per hash would cost far more than the few bytes that matter, so a task
sends one binary array per bucket and batch instead.  Before it does, equal hashes of the
batch are merged, so a value that occurs in a third of all documents reaches its bucket
once or twice per batch, not once per document.

Rows are identified by document id and a hash of their text.  Rows equal in both are
copies of one document and share its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW = ["row_id", "row_hash"]
#: Stands for a missing document id in row keys; it sorts before all others.
NO_ID = -(2**63)
#: Hashes gathered before a task sends them on.
FLUSH = 4_000_000


def bucket_count(spark: SparkSession) -> int:
    """One bucket per shuffle partition: a bucket then holds what a task is meant to hold."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def keyed(docs: DataFrame, *more: Column) -> DataFrame:
    """The texts with a never-null key to join results back by.

    Joins that take all of these columns share one shuffle of the texts.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("row_id"), F.hash("text").alias("row_hash"), "text", *more
    )


def doc_id() -> Column:
    """The document id that a row key was made from."""
    return F.nullif("row_id", F.lit(NO_ID)).alias("doc_id")


def cuts(h: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of sorted hashes begins, and their number."""
    edges = np.array([-(-(b << 64) // buckets) for b in range(buckets)], dtype=np.uint64)
    return np.append(np.searchsorted(h, edges), len(h))


def owner_order(ids: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings each bucket's documents together, and the bucket bounds in it."""
    own = (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(own.astype(np.uint32), kind="stable")
    return order, np.searchsorted(own[order], np.arange(buckets + 1, dtype=np.uint64))


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each slice between two bounds."""
    values = np.ascontiguousarray(values)
    offsets = (bounds.astype(np.int64) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def schema(names: list[str]) -> str:
    return "bucket int, " + ", ".join(f"{n} binary" for n in names)


def ship(names: list[str], bounds: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """One row per bucket that has anything; arrays not given are null."""
    full = np.flatnonzero(np.diff(bounds))
    table = {"bucket": pa.array(full.astype(np.int32))}
    for name in names:
        if name in arrays:
            table[name] = packed(arrays[name], bounds).take(pa.array(full))
        else:
            table[name] = pa.nulls(len(full), pa.binary())
    return pa.RecordBatch.from_pydict(table)


def arrays(table: pa.Table | pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    """All packed arrays of a binary column, joined."""
    return np.frombuffer(b"".join(x for x in table.column(name).to_pylist() if x), dtype=kind)


def per_bucket(df: DataFrame, run: Callable[[pa.Table], pa.Table], out: str) -> DataFrame:
    """Run a function over everything that was sent to each bucket."""
    return df.groupBy("bucket").applyInArrow(run, out)


def column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def per_row(ids: np.ndarray, hashes: np.ndarray, **values: np.ndarray) -> Iterator[pa.Table]:
    """One row per document with its packed values, which keep their order."""
    if not len(ids):
        return
    order = np.lexsort((hashes, ids))
    ids, hashes = ids[order], hashes[order]
    new = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1]))))
    bounds = np.append(new, len(ids))
    yield pa.table({"row_id": ids[new], "row_hash": hashes[new], **{k: packed(v[order], bounds) for k, v in values.items()}})
