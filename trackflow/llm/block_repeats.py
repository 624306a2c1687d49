"""Exact repeated passages, found by fixed blocks.

Every window of 35 words holds exactly one whole block of 18 words that starts at a
multiple of 18 in its document.  Those blocks are the index.  Each document probes it with
the 18-word windows at all of its positions, so a passage is found at any offset.  Only
around blocks that were hit are the full 35-word windows compared; joined together, the
repeated ones are the maximal exact repeats.

Probes carry no position, four bytes each: a block learns that it was hit, and the prober
learns it through its own blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow.llm import exchange, repeats, text
from trackflow.session import checkpoint_root

_SENT = ["probe", "block", "id", "hash", "number"]


def _probe(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    block = (window + 1) // 2
    parts: list[tuple[np.ndarray, ...]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        h, blocks, ids, hashes, numbers = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        h.sort()
        h = h[np.concatenate((np.ones(min(2, len(h)), bool), h[2:] != h[:-2]))]  # two of a kind say as much as more
        yield exchange.ship(_SENT, exchange.cuts(h, buckets), probe=h.astype(np.uint32))
        order = np.argsort(blocks)
        blocks = blocks[order]
        yield exchange.ship(_SENT, exchange.cuts(blocks, buckets), block=blocks.astype(np.uint32), id=ids[order], hash=hashes[order], number=numbers[order])

    for batch in batches:
        row_id, row_hash = exchange.column(batch, "row_id"), exchange.column(batch, "row_hash")
        for first, data, bounds in text.pieces(*text.texts(batch.column("text"))):
            start, end, edges = text.words(data, bounds)
            h = text.roll(text.hash_spans(data, start, end), block)
            inside = text.whole(edges, block)
            own = text.owner(edges)[: len(h)]
            at = np.arange(len(h)) - edges[own]
            on = np.flatnonzero(inside & (at % block == 0) & (np.diff(edges)[own] >= window))
            parts.append((h[inside], h[on], row_id[first + own[on]], row_hash[first + own[on]], (at[on] // block).astype(np.uint32)))
            if sum(len(p[0]) for p in parts) > exchange.FLUSH:
                yield from flush()
    if parts:
        yield from flush()


def _hit(table: pa.Table) -> pa.Table:
    """Blocks whose words also occur at another place."""
    probes = np.sort(exchange.arrays(table, "probe", np.uint32))
    blocks = exchange.arrays(table, "block", np.uint32)
    hit = np.searchsorted(probes, blocks, side="right") - np.searchsorted(probes, blocks) > 1
    return pa.table({
        "row_id": exchange.arrays(table, "id", np.int64)[hit], "row_hash": exchange.arrays(table, "hash", np.int32)[hit],
        "number": exchange.arrays(table, "number", np.uint32)[hit].astype(np.int32),
    })


def _around(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """All windows that hold a block that was hit."""
    block = (window + 1) // 2
    parts: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        row_id, row_hash = exchange.column(batch, "row_id"), exchange.column(batch, "row_hash")
        numbers = batch.column("numbers")
        n_hits = np.diff(numbers.offsets.to_numpy())
        flat = numbers.flatten().to_numpy()
        hit_bounds = np.concatenate(([0], np.cumsum(n_hits)))
        for first, data, bounds in text.pieces(*text.texts(batch.column("text"))):
            start, end, edges = text.words(data, bounds)
            h = text.roll(text.hash_spans(data, start, end), window)
            n = len(bounds) - 1
            doc = np.repeat(np.arange(n), n_hits[first : first + n])
            at = flat[hit_bounds[first] : hit_bounds[first + n]].astype(np.int64) * block
            starts = (at[:, None] - np.arange(window - block + 1)).ravel()
            doc = np.repeat(doc, window - block + 1)
            good = (starts >= 0) & (starts + window <= np.diff(edges)[doc])
            starts, doc = starts[good], doc[good]
            parts.append((h[edges[doc] + starts], row_id[first + doc], row_hash[first + doc], starts.astype(np.uint32)))
            if sum(len(p[0]) for p in parts) > exchange.FLUSH // 2:
                yield from repeats.send(*(np.concatenate(x) for x in zip(*parts)), buckets, False)
                parts.clear()
    if parts:
        yield from repeats.send(*(np.concatenate(x) for x in zip(*parts)), buckets, False)


def _without(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, counts = batch.column("starts").to_pylist(), batch.column("counts").to_pylist()
        kept, n_words, n_removed = [], [], []
        for first, data, bounds in text.pieces(*text.texts(batch.column("text"))):
            start, end, edges = text.words(data, bounds)
            for d in range(len(bounds) - 1):
                a, b = int(edges[d]), int(edges[d + 1])
                body, removed = data[bounds[d] : bounds[d + 1]], 0
                if starts[first + d]:
                    gone = text.covered(repeats.positions(starts[first + d], counts[first + d]), window, b - a)
                    body, removed = _cut(body, start[a:b] - bounds[d], end[a:b] - bounds[d], gone), int(gone.sum())
                n_words.append(b - a)
                n_removed.append(removed)
                kept.append(body.tobytes())
        carried = {name: batch.column(name) for name in ("doc_id", "rest") if name in batch.schema.names}
        yield pa.RecordBatch.from_pydict({**carried, "text": pa.array(kept, pa.string()), "n_words": n_words, "n_removed": n_removed})


def _cut(body: np.ndarray, begin: np.ndarray, stop: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """A text without some of its words.

    Where a run of words goes, the longer white space beside it stays, such as a paragraph
    break; at either end of the text it is the outer one.
    """
    if gone.all():
        return body[:0]
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    first, after = edges[::2], edges[1::2]
    before, last, following = stop[first - 1], stop[after - 1], np.append(begin, len(body))[after]
    keep_first = (first == 0) | ((after < len(gone)) & (begin[first] - before > following - last))
    left, right = np.where(keep_first, begin[first], before), np.where(keep_first, following, last)
    return np.concatenate([body[a:b] for a, b in zip([0, *right], [*left, len(body)])])


def drop_repeated_passages(docs: DataFrame, window: int = 35, rest: Column | None = None) -> DataFrame:
    """doc_id, text, n_words, n_removed: every text without the words of repeated passages.

    With ``rest``, such as a struct of other columns, each row also carries its value.

    A passage is ``window`` consecutive words; each one that also starts anywhere else,
    in any document, is removed with all its copies.  Words are the runs of bytes between
    ASCII white space, compared exactly.  All else stays as it is, line breaks and indentation
    included; a text that loses all its words is empty, and so is a null one.  Rows equal in
    id and text count as one document.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    buckets = exchange.bucket_count(spark)
    rows = exchange.keyed(docs)
    sent = rows.select("text", *exchange.ROW).mapInArrow(lambda b: _probe(b, window, buckets), exchange.schema(_SENT))
    hits = exchange.per_bucket(sent, _hit, "row_id long, row_hash int, number int")
    hits = hits.groupBy(*exchange.ROW).agg(F.collect_set("number").alias("numbers"))
    near = rows.join(hits, exchange.ROW)
    found = repeats.repeated_windows(near, lambda b, n: _around(b, window, n), first_stays=False)
    result = T.StructType().add("doc_id", "long").add("text", "string").add("n_words", "long").add("n_removed", "long")
    carried = [exchange.doc_id()]
    if rest is not None:
        rows = exchange.keyed(docs, rest.alias("rest"))
        result = T.StructType([result[0], rows.schema["rest"], *result[1:]])
        carried.append(F.col("rest"))
    return rows.join(found, exchange.ROW, "left").select(*carried, "text", "starts", "counts").mapInArrow(lambda b: _without(b, window), result)
