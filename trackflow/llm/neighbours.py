"""Exact nearest vectors by inner product, in three phases with a uniform threshold.

A vector is cut into slices, and each slice gives every pair of query and row a partial
score, so the rows hold one score list per slice (Cao and Wang, 2004):

1. Each block of rows sends the best entries of its lists with their whole scores.  The
   k-th best of all of them is a score that the final k best can't fall below.
2. That cutoff goes back to the rows.  A row that reaches it must reach its even share in at
   least one list; only such entries are collected.
3. Their whole scores are resolved exactly, and the k best are kept.

Components are whole numbers, so sums are exact and ties are real.  Queries are handled in
blocks, and each block of them meets each block of rows once a phase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.session import checkpoint_root

SLICES = 4
#: Rows of a block, and queries of a block.
BLOCK = 4096
QUERY_BLOCK = 2048
_FOUND = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Whole-number components as floats of a width that adds them exactly."""
    return np.frombuffer(b"".join(vectors.to_pylist()), np.int64).reshape(-1, dim)


def _lists(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The partial scores of each slice, queries by rows."""
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    kind = np.float32 if top < 2**24 else np.float64 if top < 2**53 else object
    cuts = np.array_split(np.arange(queries.shape[1]), SLICES)
    return [queries[:, c].astype(kind) @ rows[:, c].astype(kind).T for c in cuts if len(c)]


def _tops(scores: np.ndarray, k: int) -> np.ndarray:
    """For each query, the columns of its k highest entries, in any order."""
    if scores.shape[1] <= k:
        return np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _best(q: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best entries of each query; of equal scores those with smaller ids."""
    order = np.lexsort((ids, -score, q))
    q, ids, score = q[order], ids[order], score[order]
    first = np.searchsorted(q, q)
    keep = np.arange(len(q)) - first < k
    return q[keep], ids[keep], score[keep]


def whole_components(df: DataFrame, factor: int) -> DataFrame:
    """vec_id, vector (packed whole numbers) of rows whose components are all finite.

    A component x becomes floor(factor * x).  Vectors that are null, empty or hold a null
    or a non-finite component, and rows without an id, are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            flat = np.floor(lists.flatten().to_numpy(zero_copy_only=False) * factor).astype(np.int64)
            edges = np.concatenate(([0], np.cumsum(np.diff(lists.offsets.to_numpy()))))
            packed = [flat[a:b].tobytes() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "vector": pa.array(packed, pa.binary())})

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return sound.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).mapInArrow(run, "vec_id long, vector binary")


def _blocks(df: DataFrame, size: int, parts: int) -> DataFrame:
    """Vectors packed into blocks of one dimension: ids, vectors, dim."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, bytes]]] = {}
        out = lambda dim, rows: pa.RecordBatch.from_pydict({
            "dim": pa.array([dim], pa.int32()), "ids": [np.array([r[0] for r in rows], np.int64).tobytes()], "vectors": [b"".join(r[1] for r in rows)],
        })
        for batch in batches:
            for row in zip(batch.column("vec_id").to_pylist(), batch.column("vector").to_pylist()):
                rows = held.setdefault(len(row[1]) // 8, [])
                rows.append(row)
                if len(rows) == size:
                    yield out(len(row[1]) // 8, rows)
                    rows.clear()
        for dim, rows in held.items():
            if rows:
                yield out(dim, rows)

    return df.repartition(parts, "vec_id").mapInArrow(run, "dim int, ids binary, vectors binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: int = 256) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` rows with the highest inner product with each query.

    Both tables have ``vec_id`` and ``embedding``; a query is never its own neighbour, by id.
    See :func:`whole_components` for the whole numbers that scores are made of and for the
    rows that take no part.  Equal scores go to smaller ids.  Vectors only meet vectors of
    their own dimension.  Repeated rows count once.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = whole_components(vectors, factor).distinct()
    asked = whole_components(queries, factor).distinct()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    row_blocks = _blocks(rows, BLOCK, parts).withColumn("part", F.spark_partition_id()).checkpoint()
    query_blocks = _blocks(asked, QUERY_BLOCK, n_blocks).withColumn("block", F.monotonically_increasing_id()).checkpoint()

    def meet(cuts: DataFrame | None) -> DataFrame:
        q = query_blocks.select("block", F.col("dim").alias("q_dim"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
        q = q.join(cuts, "block", "left") if cuts is not None else q.withColumn("cut_ids", F.lit(None).cast("binary")).withColumn("cuts", F.lit(None).cast("binary"))
        # Every part of the rows gets every block of queries; no part needs more than its own rows.
        q = q.withColumn("q_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        return q.join(row_blocks, (F.col("q_part") == F.col("part")) & (F.col("q_dim") == F.col("dim"))).select("block", "dim", "q_ids", "q_vectors", "cut_ids", "cuts", "ids", "vectors")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for r in range(len(batch)):
                row = {name: batch.column(name)[r].as_py() for name in batch.schema.names}
                q_ids, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                q, v = (np.frombuffer(row[n], np.int64).reshape(-1, row["dim"]) for n in ("q_vectors", "vectors"))
                yield row, q_ids, ids, _lists(q, v)

    def send(q_ids, ids, at, columns, total) -> pa.RecordBatch:
        other = q_ids[at] != ids[columns]
        at, columns = at[other], columns[other]
        q, i, s = _best(q_ids[at], ids[columns], total[at, columns].astype(np.int64), k)
        return pa.RecordBatch.from_pydict({"query_id": q, "vec_id": i, "score": s})

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, q_ids, ids, lists in pairs(batches):
            seen = np.concatenate([_tops(x, k + 1) for x in lists], axis=1)
            code = np.unique(np.arange(len(q_ids))[:, None] * len(ids) + seen)
            yield send(q_ids, ids, code // len(ids), code % len(ids), sum(lists))

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, q_ids, ids, lists in pairs(batches):
            known = np.frombuffer(row["cut_ids"] or b"", np.int64)
            low = np.full(len(q_ids), -np.inf)
            if len(known):
                spot = np.minimum(np.searchsorted(known, q_ids), len(known) - 1)
                low = np.where(known[spot] == q_ids, np.frombuffer(row["cuts"], np.float64)[spot], low)
            share = (low / len(lists))[:, None]
            at, columns = np.nonzero(np.logical_or.reduce([x >= share for x in lists]))
            total = sum(lists)
            enough = total[at, columns] >= low[at]
            yield send(q_ids, ids, at[enough], columns[enough], total)

    def lowest(table: pa.Table) -> pa.Table:
        order = table.sort_by("query_id")
        return pa.table({"block": order.column("block")[:1], "cut_ids": [order.column("query_id").to_numpy().tobytes()], "cuts": [order.column("cut").to_numpy().astype(float).tobytes()]})

    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    sent = meet(None).mapInArrow(first, _FOUND)
    cuts = sent.withColumn("rank", best).where(F.col("rank") == k).select("query_id", F.col("score").alias("cut"))
    owners = query_blocks.select("block", "ids").mapInArrow(_ids, "block long, query_id long")
    cuts = owners.join(cuts, "query_id").groupBy("block").applyInArrow(lowest, "block long, cut_ids binary, cuts binary")
    found = meet(cuts).mapInArrow(rest, _FOUND)
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, ids in zip(batch.column("block").to_pylist(), batch.column("ids").to_pylist()):
            ids = np.frombuffer(ids, np.int64)
            yield pa.RecordBatch.from_pydict({"block": np.full(len(ids), block), "query_id": ids})

