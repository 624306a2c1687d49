"""Ranked search for many queries over all documents, term at a time with few accumulators.

The terms of all queries are looked up in every document once, and what is found is written as
compact postings, a row for each document.  Document frequencies and lengths of the whole
corpus then give each term its weight.

Each task indexes stretches of documents and ranks them for every query.  It takes the query's
terms from the rarest on and adds their shares to the accumulators of the documents that
have them.  As soon as all terms that are left couldn't lift a new document to the k-th best
score so far, no more accumulators are created; those that exist are updated to the end, so all
scores are exact.  The k-th best score of earlier stretches holds for the later ones too.  Tasks
return their best k documents for each query, and these are merged.

Terms are compared by 64-bit hashes.  Scores are whole numbers, equal on every machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.llm import exchange, text
from trackflow.session import scratch_dir

#: Query terms that are handled together; further ones take another pass over the documents.
TERMS = 1 << 20
#: Postings of a stretch of documents.
STRETCH = 1 << 22
POSTINGS = "doc_id long, n_terms long, terms binary, counts binary"
HITS = "query int, doc_id long, score long, task int"

#: Letters and digits stay, A-Z in lower case, and so does all that isn't ASCII; the rest separates terms.
_TERM_BYTES = np.full(256, 32, np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _TERM_BYTES[_first : _last + 1] = text.LOWER[_first : _last + 1]


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first document, hashes of its terms, bounds of the documents) of some texts at a time."""
    for first, data, bounds in text.pieces(*text.texts(column)):
        data = _TERM_BYTES[data]
        start, end, edges = text.words(data, bounds)
        yield first, text.hash_spans(data, start, end) if len(start) else np.zeros(0, np.uint64), edges


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, h, edges in _terms(batch.column("text")):
            rows = pa.array(first + text.owner(edges))
            yield pa.RecordBatch.from_arrays([batch.column("item").take(rows), pa.array(h.view(np.int64))], names=["item", "term"])


def _postings(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Which of the ``known`` terms each document has, and how often; documents without terms are left out."""
    for batch in batches:
        for first, h, edges in _terms(batch.column("text")):
            n = len(edges) - 1
            at = np.minimum(np.searchsorted(known, h), len(known) - 1)
            hit = known[at] == h
            code, count = np.unique(text.owner(edges)[hit] * len(known) + at[hit], return_counts=True)
            bounds = np.searchsorted(code, np.arange(n + 1) * len(known))
            rows = pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(first, n), "n_terms": np.diff(edges),
                "terms": exchange.packed((code % len(known)).astype(np.uint32), bounds), "counts": exchange.packed(count.astype(np.uint32), bounds),
            })
            yield rows.filter(pa.array(np.diff(edges) > 0))


def _frequencies(batches: Iterator[pa.RecordBatch], terms: int) -> Iterator[pa.RecordBatch]:
    """In how many documents each term is; at -1 the number of documents and at -2 that of their terms."""
    found, docs, total = np.zeros(terms, np.int64), 0, 0
    for batch in batches:
        found += np.bincount(exchange.arrays(batch, "terms", np.uint32), minlength=terms)
        docs += len(batch)
        total += int(exchange.column(batch, "n_terms").sum())
    there = np.flatnonzero(found)
    yield pa.RecordBatch.from_pydict({"term": np.append([-1, -2], there), "n": np.append([docs, total], found[there])})


class Stretch:
    """An index of some documents: of each term, the documents that have it and its share of their scores."""

    def __init__(self, names: np.ndarray, sizes: np.ndarray, found: list[np.ndarray], counts: np.ndarray, docs: int, total: int, terms: int):
        order = np.argsort(names, kind="stable")  # ties go to the smaller id, so documents lie in that order
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.names = names[order]
        doc = np.repeat(place, [len(f) for f in found])
        term, tf = np.concatenate(found).astype(np.int64), counts.astype(np.int64)
        length = 100 - 50 + (50 * sizes[order] * docs) // total
        share = (1_000_000_000 * tf) // (1000 * tf + 20 * length[doc])
        by_term = np.lexsort((doc, term))
        self.doc, self.share = doc[by_term], share[by_term]
        self.edges = np.searchsorted(term[by_term], np.arange(terms + 1))
        filled = np.flatnonzero(np.diff(self.edges))
        self.most = np.zeros(terms, np.int64)
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.share, self.edges[filled])

    def best(self, terms: np.ndarray, weight: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``k`` best documents for ``terms``, the rarest first.

        Documents below ``floor``, a score that k others are known to reach, may be missing.
        """
        score = np.zeros(len(self.names), np.int64)
        left = np.cumsum((weight * self.most[terms])[::-1])[::-1]
        kept: np.ndarray | None = None
        for t, w, possible in zip(terms.tolist(), weight.tolist(), left.tolist()):
            if kept is None and possible < max(floor, self._kth(score, k) if possible < score.max(initial=0) else 0):
                kept = np.flatnonzero(score)
            docs, share = self.doc[self.edges[t] : self.edges[t + 1]], self.share[self.edges[t] : self.edges[t + 1]]
            if kept is None:
                score[docs] += w * share
            elif len(docs) and len(kept):
                at = np.minimum(np.searchsorted(docs, kept), len(docs) - 1)
                hit = docs[at] == kept
                score[kept[hit]] += w * share[at[hit]]
        found = np.flatnonzero(score >= max(1, floor, self._kth(score, k)))
        found = found[np.argsort(-score[found], kind="stable")[:k]]
        return self.names[found], score[found]

    @staticmethod
    def _kth(score: np.ndarray, k: int) -> int:
        return int(np.partition(score, len(score) - k)[len(score) - k]) if len(score) >= k else 0


def _ranked(batches: Iterator[pa.RecordBatch], queries: list[np.ndarray], weight: np.ndarray, docs: int, total: int, k: int) -> Iterator[pa.RecordBatch]:
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    parts: list[pa.RecordBatch] = []
    held = 0

    def rank() -> None:
        table = pa.Table.from_batches(parts)
        parts.clear()
        names = table.column("doc_id").fill_null(exchange.NO_ID).to_numpy()
        found = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("terms")]
        stretch = Stretch(names, table.column("n_terms").to_numpy(), found, exchange.arrays(table, "counts", np.uint32), docs, total, len(weight))
        for q, terms in enumerate(queries):
            name, score = best[q]
            more, scores = stretch.best(terms, weight[terms], k, int(score[-1]) if len(score) == k else 0)
            name, score = np.append(name, more), np.append(score, scores)
            order = np.lexsort((name, -score))[:k]
            best[q] = name[order], score[order]

    for batch in batches:
        parts.append(batch)
        held += batch.column("terms").nbytes // 4
        if held >= STRETCH:
            rank()
            held = 0
    if parts:
        rank()
    task = TaskContext.get().partitionId()
    sizes = [len(name) for name, _ in best]
    for first in range(0, len(best), 1000):
        names, scores = (np.concatenate(x) for x in zip(*best[first : first + 1000]))
        query = np.repeat(np.arange(first, first + len(best[first : first + 1000]), dtype=np.int32), sizes[first : first + 1000])
        yield pa.RecordBatch.from_pydict({"query": query, "doc_id": names, "score": scores, "task": np.full(len(names), task, np.int32)})


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank, doc_id, score: the ``k`` documents with the highest scores for each item.

    Ranks begin at 1 and have no ties: equal scores are ranked by ``doc_id``, a null one first.
    Documents that share no term with an item, or only terms without weight, aren't returned,
    so an item can have fewer than ``k`` rows, and one without terms has none.  Null texts are
    empty.  Each row of ``docs`` is a document of its own, repeated ones too; rows of ``items``
    with the same id are one item with all their terms.  Both may have any other columns.

    Items are handled in blocks of about a million terms in all, each in one pass over the texts.
    Postings are written to the session's checkpoint folder.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "query-terms")
    kind = items.schema["item_id"].dataType.simpleString()
    asked = items.select(F.col("item_id").alias("item"), "text").mapInArrow(_query_terms, f"item {kind}, term long").distinct()
    asked.write.parquet(path)
    asked = spark.read.parquet(path)
    blocks = -(-asked.count() // TERMS)
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in range(blocks):
        found = _search_block(rows, asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block), k)
        result = found if blocks == 1 else result.unionByName(found)
    return result


def _search_block(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    table = asked.toArrow()
    known, term = np.unique(table.column("term").to_numpy().view(np.uint64), return_inverse=True)
    items = table.column("item").combine_chunks().dictionary_encode(null_encoding="encode")
    names = items.dictionary
    if not len(known):
        return spark.createDataFrame([], asked.select(F.col("item").alias("item_id"), F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).schema)

    path = scratch_dir(spark, "postings")
    docs.mapInArrow(lambda batches: _postings(batches, known), POSTINGS).write.parquet(path, compression="zstd")
    postings = spark.read.schema(POSTINGS).parquet(path)
    counts = postings.mapInArrow(lambda batches: _frequencies(batches, len(known)), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    count = dict(zip(counts.column("term").to_pylist(), counts.column("n").to_pylist()))
    n, total = count.get(-1, 0), count.get(-2, 0)
    frequency = [count.get(t, 0) for t in range(len(known))]
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) if df else 0 for df in frequency], np.int64)
    order = np.lexsort((term, np.array(frequency)[term], items.indices.to_numpy()))
    queries = np.split(term[order], np.cumsum(np.bincount(items.indices.to_numpy(), minlength=len(names)))[:-1])

    hits = postings.mapInArrow(lambda batches: _ranked(batches, queries, weight, n, total, k), HITS)
    best_first = [F.desc("score"), F.asc("doc_id")]
    # First among some tasks each, so that no item has the results of all tasks in one place.
    hits = hits.withColumn("slot", F.col("task") % 64)
    hits = hits.withColumn("rank", F.row_number().over(Window.partitionBy("query", "slot").orderBy(*best_first))).where(F.col("rank") <= k)
    hits = hits.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*best_first))).where(F.col("rank") <= k)
    named = spark.createDataFrame(pa.table({"query": np.arange(len(names), dtype=np.int32), "item_id": names}))
    doc_id = F.nullif("doc_id", F.lit(exchange.NO_ID)).alias("doc_id")
    return hits.join(named, "query").select("item_id", "rank", doc_id, "score")
