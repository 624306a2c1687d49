"""Repeated byte strings by prefix-free parsing.

A rolling hash over 8 bytes is the trigger: for strings of 100 bytes, the position with the
smallest hash among 52 in a row ends one phrase and starts the next.  Phrases
overlap, so that every string of the wanted length lies whole in exactly one phrase, and
equal strings always lie at the same place of phrases with the same trigger text.  That
splits the search in two:

* the parse: phrases are grouped by the text after their trigger.  Where all phrases of a
  group are equal, their strings are equal too, and corpus order (document, position)
  alone says which copy came first.  Long copies are settled here, phrase by phrase.
* the dictionary: where phrases of a group differ, the strings of each distinct phrase are
  compared by their 64-bit hashes, and the first of equal ones in corpus order stays.

Only the dictionary step looks at single byte positions, and it sees each distinct phrase
once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackflow.llm import exchange, repeats, text
from trackflow.session import checkpoint_root

TRIGGER = 8
#: Phrases are grouped by so many times TRIGGER bytes from their trigger on.
GRAMS = 6
_BYTE = text.mix(np.arange(1, 257, dtype=np.uint64))
_SENT = ["group", "phrase", "id", "hash", "start", "n", "mixed", "old_id", "old_hash", "old_start", "old_n", "new_id", "new_hash", "new_start", "new_n"]
_PARSED = ["old_id", "old_hash", "old_start", "old_n", "new_id", "new_hash", "new_start", "new_n"]
_ROWS = "row_id long, row_hash int, old boolean, starts binary, counts binary"


def parse(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(first start, number of starts, trigger group, phrase hash) of each phrase of a piece.

    A phrase serves the strings that start at its consecutive starts.
    """
    reach = length - GRAMS * TRIGGER  # so that the grouped text after the trigger lies in the string
    codes = _BYTE[data]
    grams = text.roll(codes, TRIGGER)
    strings = text.roll(codes, length)
    inside = np.flatnonzero(text.whole(bounds, length))
    if not len(inside):
        return inside, inside, strings[:0], strings[:0]
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < reach:
        low = np.minimum(low[: len(low) - (reach - width)], low[reach - width :])
    trigger = (low[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (trigger[1:] != trigger[:-1]) | (inside[1:] != inside[:-1] + 1))))
    last = np.append(new[1:], len(inside)) - 1
    start, n = inside[new], inside[last] - inside[new] + 1
    # A phrase is given by its first and last string, which overlap, and the distance between them.
    phrase = text.mix(strings[start] * np.uint64(0x9E3779B97F4A7C15) + strings[start + n - 1] + n.astype(np.uint64))
    at = trigger[new]
    group = text.mix(sum(grams[at + i * TRIGGER] * np.uint64(2 * i + 3) for i in range(GRAMS)))
    return start, n, group, phrase


def _sort_phrases(group, phrase, ids, hashes, starts, n, mixed):
    """Sort phrases by group, phrase and corpus order; tell old copies and phrases of groups that differ."""
    order = np.lexsort((starts, hashes, ids, phrase, group))
    group, phrase, ids, hashes, starts, n = (x[order] for x in (group, phrase, ids, hashes, starts, n))
    new_group = np.concatenate((np.ones(min(1, len(group)), bool), group[1:] != group[:-1]))
    new_phrase = new_group | np.concatenate((np.ones(min(1, len(group)), bool), phrase[1:] != phrase[:-1]))
    lead = np.flatnonzero(new_phrase)[np.cumsum(new_phrase) - 1] if len(group) else np.zeros(0, np.int64)
    copy = (ids == ids[lead]) & (hashes == hashes[lead]) & (starts == starts[lead])
    several = np.add.reduceat(new_phrase, np.flatnonzero(new_group)) > 1 if len(group) else new_group
    differs = several[np.cumsum(new_group) - 1] | text.among(group, mixed)
    return (group, phrase, ids, hashes, starts, n), ~copy, differs & copy


def _sides(found: tuple, picked: np.ndarray, side: str, buckets: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    _, _, ids, hashes, starts, n = (x[picked] for x in found)
    order, bounds = exchange.owner_order(ids, buckets)
    return bounds, {f"{side}_id": ids[order], f"{side}_hash": hashes[order], f"{side}_start": starts[order], f"{side}_n": n[order]}


def _send(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    parts: list[tuple[np.ndarray, ...]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        found, old, differs = _sort_phrases(*(np.concatenate(x) for x in zip(*parts)), np.zeros(0, np.uint32))
        parts.clear()
        group, phrase, ids, hashes, starts, n = found
        # A group that already differs here needs no comparison elsewhere: one word to the others is enough.
        mixed = np.unique(group[differs])
        sole = ~old & ~text.among(group, mixed)
        # Groups keep 32 bits; the bucket adds more.  A false match only costs a look at the suffixes.
        yield exchange.ship(
            _SENT, exchange.cuts(group[sole], buckets), group=group[sole].astype(np.uint32), phrase=phrase[sole],
            id=ids[sole], hash=hashes[sole], start=starts[sole], n=n[sole],
        )
        yield exchange.ship(_SENT, exchange.cuts(mixed, buckets), mixed=mixed.astype(np.uint32))
        for picked, side in ((old, "old"), (differs, "new")):
            bounds, columns = _sides(found, picked, side, buckets)
            yield exchange.ship(_SENT, bounds, **columns)

    for batch in batches:
        row_id, row_hash = exchange.column(batch, "row_id"), exchange.column(batch, "row_hash")
        for first, data, bounds in text.pieces(*text.texts(batch.column("text"))):
            start, n, group, phrase = parse(data, bounds, length)
            doc = np.searchsorted(bounds, start, side="right") - 1
            parts.append((group, phrase, row_id[first + doc], row_hash[first + doc], (start - bounds[doc]).astype(np.uint32), n.astype(np.uint8)))
            if sum(len(p[0]) for p in parts) > exchange.FLUSH // 4:
                yield from flush()
    if parts:
        yield from flush()


_KINDS = {"id": np.int64, "hash": np.int32, "start": np.uint32, "n": np.uint8}


def _compare(table: pa.Table, buckets: int) -> pa.Table:
    get = lambda name, kind: exchange.arrays(table, name, kind)
    found, old, differs = _sort_phrases(
        get("group", np.uint32), get("phrase", np.uint64), *(get(k, t) for k, t in _KINDS.items()), np.unique(get("mixed", np.uint32))
    )
    out = []
    for picked, side in ((old, "old"), (differs, "new")):
        bounds, columns = _sides(found, picked, side, buckets)
        out.append(exchange.ship(_PARSED, bounds, **columns))
        ids = get(f"{side}_id", np.int64)
        order, bounds = exchange.owner_order(ids, buckets)
        out.append(exchange.ship(_PARSED, bounds, **{f"{side}_{k}": get(f"{side}_{k}", t)[order] for k, t in _KINDS.items()}))
    return pa.Table.from_batches(out)


def _per_document(table: pa.Table) -> pa.Table:
    out = []
    for side in ("old", "new"):
        ids, hashes, starts, n = (exchange.arrays(table, f"{side}_{k}", t) for k, t in _KINDS.items())
        for rows in exchange.per_row(ids, hashes, starts=starts, counts=n.astype(np.uint32)):
            out.append(rows.add_column(2, "old", pa.array(np.full(len(rows), side == "old"))))
    return pa.concat_tables(out) if out else pa.table({"row_id": pa.array([], pa.int64()), "row_hash": pa.array([], pa.int32()), "old": pa.array([], pa.bool_()), "starts": pa.array([], pa.binary()), "counts": pa.array([], pa.binary())})


def _suffixes(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The strings of distinct phrases, to be compared by their hashes."""
    parts: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        row_id, row_hash = exchange.column(batch, "row_id"), exchange.column(batch, "row_hash")
        starts, counts = batch.column("starts").to_pylist(), batch.column("counts").to_pylist()
        for first, data, bounds in text.pieces(*text.texts(batch.column("text"))):
            strings = text.roll(_BYTE[data], length)
            n = len(bounds) - 1
            at = [repeats.positions(starts[first + d], counts[first + d]) for d in range(n)]
            doc = np.repeat(np.arange(n), [len(x) for x in at])
            at = np.concatenate(at)
            parts.append((strings[bounds[doc] + at], row_id[first + doc], row_hash[first + doc], at.astype(np.uint32)))
            if sum(len(p[0]) for p in parts) > exchange.FLUSH // 2:
                yield from repeats.send(*(np.concatenate(x) for x in zip(*parts)), buckets, True)
                parts.clear()
    if parts:
        yield from repeats.send(*(np.concatenate(x) for x in zip(*parts)), buckets, True)


def _without(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text.texts(batch.column("text"))
        sides = [batch.column(name).to_pylist() for name in ("starts", "counts", "more_starts", "more_counts")]
        kept, n_removed, n_spans = [], [], []
        for d, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            starts, counts = (b"".join(s[d] or b"" for s in pair) for pair in (sides[::2], sides[1::2]))
            if starts:
                begin, end = repeats.spans(np.frombuffer(starts, np.uint32), np.frombuffer(counts, np.uint32), length)
                left = np.concatenate(([0], end)), np.append(begin, b - a)
                kept.append(b"".join(data[a + x : a + y].tobytes() for x, y in zip(*left)))
                n_removed.append(int((end - begin).sum()))
                n_spans.append(len(begin))
            else:
                kept.append(data[a:b].tobytes())
                n_removed.append(0)
                n_spans.append(0)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "kept": pa.array(kept, pa.binary()), "n_bytes": np.diff(bounds), "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()),
        })


def drop_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, kept (bytes), n_bytes, n_removed, n_spans: every text without repeated strings.

    A byte goes if a string of ``length`` bytes covers it that also starts earlier: in a
    document with a smaller id, or earlier in the same one.  Strings never cross documents
    and are judged on the input; overlaps count.  ``length`` is from 64 to 255.  What is
    kept can end inside a character, so it is binary.  Null texts are empty; a null id
    comes before all others; rows equal in id and text count as one document.
    """
    if not 64 <= length <= 255:
        raise ValueError("length must be from 64 to 255 bytes")
    spark = docs.sparkSession
    checkpoint_root(spark)
    buckets = exchange.bucket_count(spark)
    rows = exchange.keyed(docs)
    sent = rows.select("text", *exchange.ROW).mapInArrow(lambda b: _send(b, length, buckets), exchange.schema(_SENT))
    parsed = exchange.per_bucket(sent, lambda t: _compare(t, buckets), exchange.schema(_PARSED))
    parsed = exchange.per_bucket(parsed, _per_document, _ROWS).checkpoint()
    open_phrases = rows.join(parsed.where("not old").drop("old"), exchange.ROW)
    found = repeats.repeated_windows(open_phrases, lambda b, n: _suffixes(b, length, n), first_stays=True)
    copies = parsed.where("old").select(*exchange.ROW, "starts", "counts")
    gone = copies.join(found.toDF(*exchange.ROW, "more_starts", "more_counts"), exchange.ROW, "full")
    return rows.join(gone, exchange.ROW, "left").select(exchange.doc_id(), "text", "starts", "counts", "more_starts", "more_counts").mapInArrow(
        lambda b: _without(b, length), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
