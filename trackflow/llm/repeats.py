"""Which fixed-length windows of a corpus occur more than once, and the text without them.

Callers choose candidate windows; this module settles each one by its full hash.  Windows
travel as packed arrays (see ``exchange``), merged per batch, and the answer comes back as
one row per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackflow.llm import exchange
from trackflow.llm.text import among

_SENT = ["window", "id", "hash", "start", "known", "done_id", "done_hash", "done_start", "done_n"]
_FOUND = ["id", "hash", "start", "n"]
FOUND = "row_id long, row_hash int, starts binary, counts binary"


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows begin that differ from the row before in any column."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _runs(ids, hashes, starts):
    """Consecutive starts of a document as (id, hash, first start, number)."""
    order = np.lexsort((starts, hashes, ids))
    ids, hashes, starts = ids[order], hashes[order], starts[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1]) | (starts[1:].astype(np.int64) > starts[:-1].astype(np.int64) + 1)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(ids)) - 1
    return ids[at], hashes[at], starts[at], (starts[last] - starts[at] + 1 if len(at) else starts[at]).astype(np.uint32)


def _settle(window, ids, hashes, starts, known, first_stays):
    """Split windows into (kept as candidates, known to repeat)."""
    order = np.lexsort((starts, hashes, ids, window)) if first_stays else np.argsort(window)
    window, ids, hashes, starts = window[order], ids[order], hashes[order], starts[order]
    new = _changes(window)
    if first_stays:
        # A row that occurs twice in the input is one document: its windows are not repeats of each other.
        group = np.flatnonzero(new)[np.cumsum(new) - 1]
        twice = ~((ids == ids[group]) & (hashes == hashes[group]) & (starts == starts[group]))
    else:
        lone = new & np.append(new[1:], True)
        twice = ~lone
        if twice.any():
            at = np.flatnonzero(twice)
            group = np.flatnonzero(new)[np.cumsum(new) - 1][at]
            other = (ids[at] != ids[group]) | (hashes[at] != hashes[group]) | (starts[at] != starts[group])
            real = np.unique(window[at][other])
            twice[at] = among(window[at], real)
        twice |= among(window, known)
    return (window, ids, hashes, starts), twice


def send(window, ids, hashes, starts, buckets: int, first_stays: bool) -> Iterator[pa.RecordBatch]:
    """Pack a batch's candidate windows, already settled among themselves."""
    if not len(window):
        return
    (window, ids, hashes, starts), twice = _settle(window, ids, hashes, starts, np.zeros(0, np.uint64), first_stays)
    left = ~twice
    yield exchange.ship(_SENT, exchange.cuts(window[left], buckets), window=window[left], id=ids[left], hash=hashes[left], start=starts[left])
    if not twice.any():
        return
    if not first_stays:
        known = np.unique(window[twice])
        yield exchange.ship(_SENT, exchange.cuts(known, buckets), known=known)
    ids, hashes, starts, n = _runs(ids[twice], hashes[twice], starts[twice])
    order, bounds = exchange.owner_order(ids, buckets)
    yield exchange.ship(_SENT, bounds, done_id=ids[order], done_hash=hashes[order], done_start=starts[order], done_n=n[order])


def _per_document(table: pa.Table) -> pa.Table:
    ids, hashes = exchange.arrays(table, "id", np.int64), exchange.arrays(table, "hash", np.int32)
    starts, n = exchange.arrays(table, "start", np.uint32), exchange.arrays(table, "n", np.uint32)
    rows = list(exchange.per_row(ids, hashes, starts=starts, counts=n))
    return rows[0] if rows else pa.table({"row_id": pa.array([], pa.int64()), "row_hash": pa.array([], pa.int32()), "starts": pa.array([], pa.binary()), "counts": pa.array([], pa.binary())})


def repeated_windows(candidates: DataFrame, find: Callable[[Iterator[pa.RecordBatch], int], Iterator[pa.RecordBatch]], first_stays: bool) -> DataFrame:
    """Starts of the repeated windows of each document, as packed runs (start, number of starts).

    ``find`` turns batches of ``candidates`` into packed windows by :func:`send`.  With
    ``first_stays`` the window with the smallest (document id, start) isn't a repeat.
    """
    buckets = exchange.bucket_count(candidates.sparkSession)

    def settle(table: pa.Table) -> pa.Table:
        (_, ids, hashes, starts), twice = _settle(
            exchange.arrays(table, "window", np.uint64), exchange.arrays(table, "id", np.int64), exchange.arrays(table, "hash", np.int32),
            exchange.arrays(table, "start", np.uint32), np.unique(exchange.arrays(table, "known", np.uint64)), first_stays,
        )
        ids, hashes, starts, n = _runs(ids[twice], hashes[twice], starts[twice])
        ids = np.concatenate((ids, exchange.arrays(table, "done_id", np.int64)))
        hashes = np.concatenate((hashes, exchange.arrays(table, "done_hash", np.int32)))
        starts = np.concatenate((starts, exchange.arrays(table, "done_start", np.uint32)))
        n = np.concatenate((n, exchange.arrays(table, "done_n", np.uint32)))
        order, bounds = exchange.owner_order(ids, buckets)
        return pa.Table.from_batches([exchange.ship(_FOUND, bounds, id=ids[order], hash=hashes[order], start=starts[order], n=n[order])])

    sent = candidates.mapInArrow(lambda batches: find(batches, buckets), exchange.schema(_SENT))
    found = exchange.per_bucket(sent, settle, exchange.schema(_FOUND))
    return exchange.per_bucket(found, _per_document, FOUND)


def spans(starts: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs of windows of length ``k`` into the maximal spans they cover."""
    order = np.argsort(starts, kind="stable")
    begin = starts[order].astype(np.int64)
    end = np.maximum.accumulate(begin + counts[order] + k - 1)
    new = np.concatenate(([True], begin[1:] > end[:-1]))
    return begin[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


def positions(starts: bytes, counts: bytes) -> np.ndarray:
    """Every single start of packed runs."""
    starts, counts = (np.frombuffer(x, np.uint32).astype(np.int64) for x in (starts, counts))
    first = np.cumsum(counts) - counts
    return np.repeat(starts - first, counts) + np.arange(counts.sum())
