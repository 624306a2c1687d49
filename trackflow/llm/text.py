"""Vectorised text primitives for Arrow batches: words, lines, and rolling hashes.

A batch of texts is one byte array plus document bounds.  Everything below works on
whole arrays of bytes or words, piece by piece, so memory stays at a few dozen bytes per
byte of the longest document and no Python code runs per word.

Hashes are 64 bits wide.  Their keys come from fixed seeds, so every task, run and
machine gives the same hash to the same text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[32, 9, 10, 11, 12, 13]] = True

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = 0x9E3779B97F4A7C15
_keys = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _position_keys(n: int) -> np.ndarray:
    global _keys
    if len(_keys) < n:
        _keys = np.random.default_rng(20240229).integers(1, 2**64, 2 * n, dtype=np.uint64)
    return _keys


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its n + 1 document bounds; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, bounds


def pieces(data: np.ndarray, bounds: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first document, bytes, bounds) of runs of whole documents of about ``limit`` bytes."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 word bounds of the documents."""
    solid = ~SEPARATOR[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    filled = bounds[1:] > bounds[:-1]
    begins[bounds[:-1][filled]] = solid[bounds[:-1][filled]]
    ends[bounds[1:][filled] - 1] = solid[bounds[1:][filled] - 1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each non-empty byte span; spans must be in order and must not overlap."""
    out = np.empty(len(start), np.uint64)
    length = end - start
    total = np.concatenate(([0], np.cumsum(length)))
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(total, total[first] + PIECE_BYTES, side="right")) - 1)
        size = length[first:last]
        at = total[first:last] - total[first]
        inside = np.arange(total[last] - total[first]) - np.repeat(at, size)
        value = data[inside + np.repeat(start[first:last], size)].astype(np.uint64)
        value += np.uint64(1)
        value *= _position_keys(int(size.max()))[inside]
        out[first:last] = np.add.reduceat(value, at)
        first = last
    return mix(out)


def roll(h: np.ndarray, k: int) -> np.ndarray:
    """Hashes of each run of ``k`` consecutive hashes, built by doubling; one per start."""
    if len(h) < k:
        return np.zeros(0, np.uint64)
    done, size, block, length = None, 0, h, 1
    while True:
        if k & length:
            if done is None:
                done = block
            else:
                n = min(len(done), len(block) - size)
                done = done[:n] * np.uint64(pow(_STEP, length, 2**64)) + block[size : size + n]
            size += length
        if size == k:
            return mix(done[: len(h) - k + 1])
        block = block[:-length] * np.uint64(pow(_STEP, length, 2**64)) + block[length:]
        length *= 2


def whole(bounds: np.ndarray, k: int) -> np.ndarray:
    """For each start that ``roll`` covers, whether its ``k`` items lie in one document."""
    n = int(bounds[-1]) - k + 1
    if n <= 0:
        return np.zeros(0, bool)
    edges = bounds[1:-1]
    crossing = np.zeros(n + k + 1, np.int32)
    np.add.at(crossing, np.maximum(edges - k + 1, 0), 1)
    np.add.at(crossing, edges, -1)
    return np.cumsum(crossing)[:n] == 0


def covered(starts: np.ndarray, k: int, n: int) -> np.ndarray:
    """Which of ``n`` items are covered by a run of ``k`` from one of ``starts``."""
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + k, n), -1)
    return np.cumsum(edges)[:n] > 0


def per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many items are set in each document."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def owner(bounds: np.ndarray) -> np.ndarray:
    """The document number of every item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def repeated(h: np.ndarray) -> np.ndarray:
    """The distinct values that occur more than once, sorted."""
    h = np.sort(h)
    return np.unique(h[1:][h[1:] == h[:-1]])


def among(h: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(h), bool)
    return known[np.minimum(np.searchsorted(known, h), len(known) - 1)] == h
