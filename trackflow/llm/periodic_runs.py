"""Periodic runs of words: the same few words over and over, however long the period.

A document is read from left to right.  Whenever two neighbouring blocks of 1, 2, 4, ... words
are complete, they become a catcher: the words that follow are compared with it, and its first
recurrence, one period on, is a square (two equal halves).  A catcher of blocks of h words
catches the periods from h + 1 to 2 h.  Neighbouring catchers that catch the same period lie in
the same run, and only the words around its first and last one have to be compared one by
one to find where it begins and ends.

The catchers of one block size advance together over a batch of documents, in array operations.
A word takes part in two comparisons for each block size, and nothing is kept but one hash a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackflow.llm import text

#: A run repeats its period this often, and has this many words, at least.
REPEATS, SHORTEST = 4, 6
SCHEMA = "doc_id long, text string, n_words long, runs array<struct<start:long,length:long,period:long>>"

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _doubled(h: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all windows of 2 k words from those of k words."""
    return text.mix(h[:-k] * _FACTOR + h[k:]) if len(h) > k else h[:0]


def _caught(pairs: np.ndarray, h: int) -> tuple[np.ndarray, np.ndarray]:
    """Which catchers (at multiples of ``h``) recur within 2 h words, but not within h, and how far on."""
    m = -(-len(pairs) // h)
    ahead = np.concatenate((pairs, np.zeros(2 * h + 1, np.uint64)))
    own = pairs[::h]
    # The distances h + 1 to 2 h of one catcher are followed by those of the next one.
    at = np.flatnonzero(ahead[h + 1 : h + 1 + m * h].reshape(m, h) == own[:, None])
    catcher, first = np.unique(at // h, return_index=True)
    period = at[first] % h + h + 1
    sooner = (ahead[1 : 1 + m * h].reshape(m, h)[catcher] == own[catcher, None]).any(axis=1)
    if h == 1:
        return catcher, np.where(sooner, 1, period)
    return catcher[~sooner], period[~sooner]


def find_runs(words: np.ndarray, longest: int, repeats: int = REPEATS, shortest: int = SHORTEST) -> np.ndarray:
    """(start, length, period) of the maximal runs in a sequence of word hashes, by start, then period.

    ``longest`` is the length of the longest document among them; ``repeats`` is 4 at least.
    Documents must be kept apart by words of their own.
    """
    found = [np.zeros((0, 3), np.int64)]
    block, h = words, 1
    while h == 1 or repeats * (h + 1) <= longest:
        pairs = _doubled(block, h)
        if not len(pairs):
            break
        catcher, period = _caught(pairs, h)
        if h == 1:  # periods of one word recur at once
            alone = np.flatnonzero(pairs[1:] == pairs[:-1])
            catcher = np.concatenate((catcher, alone))
            period = np.concatenate((period, np.ones(len(alone), np.int64)))
            catcher, first = np.unique(catcher, return_index=True)
            period = period[first]
        if len(catcher):
            new = np.ones(len(catcher), bool)
            new[1:] = (np.diff(catcher) != 1) | (np.diff(period) != 0)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(catcher)) - 1
            q, start = period[first], catcher[first] * h
            end = catcher[last] * h + 2 * h + q
            maybe = end - start + 2 * h >= np.maximum(repeats * q, shortest)
            q, start, end = q[maybe], start[maybe], end[maybe]
            start = start - _equal(words, start - 1, q, h, -1)
            end = end + _equal(words, end, -q, h, 1)
            runs = np.stack((start, end - start, q), axis=1)
            found.append(runs[runs[:, 1] >= np.maximum(repeats * q, shortest)])
        block, h = pairs, 2 * h
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _equal(words: np.ndarray, at: np.ndarray, shift: np.ndarray, most: int, step: int) -> np.ndarray:
    """How many words from ``at`` on, in the direction of ``step``, equal those ``shift`` away; at most ``most``."""
    place = at[:, None] + step * np.arange(most)
    other = place + shift[:, None]
    inside = (np.minimum(place, other) >= 0) & (np.maximum(place, other) < len(words))
    same = inside & (words[np.clip(place, 0, len(words) - 1)] == words[np.clip(other, 0, len(words) - 1)])
    return np.where(same.all(axis=1), most, same.argmin(axis=1))


def _without(body: np.ndarray, begin: np.ndarray, stop: np.ndarray, runs: np.ndarray) -> bytes:
    """A text whose runs are cut after their first period; one space stands for each cut."""
    edges = np.zeros(len(begin) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges)[:-1] == 0
    turns = np.flatnonzero(np.diff(kept, prepend=False, append=False))
    return b" ".join(body[begin[a] : stop[b - 1]].tobytes() for a, b in zip(turns[::2], turns[1::2]))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("doc_id")
        for first, data, bounds in text.pieces(*text.texts(batch.column("text"))):
            start, end, edges = text.words(data, bounds)
            n = len(bounds) - 1
            # A word that occurs nowhere else follows each document.
            apart = text.mix(np.arange(1, n + 1, dtype=np.uint64) << np.uint64(40))
            codes = np.insert(text.hash_spans(data, start, end), edges[1:], apart) if len(start) else apart
            begins = edges[:-1] + np.arange(n)
            found = find_runs(codes, int(np.diff(edges).max()))
            cuts = np.searchsorted(found[:, 0], np.append(begins, len(codes)))
            found[:, 0] -= np.repeat(begins, np.diff(cuts))
            kept = []
            for d in range(n):
                body = data[bounds[d] : bounds[d + 1]]
                if cuts[d] < cuts[d + 1]:
                    own = slice(edges[d], edges[d + 1])
                    kept.append(_without(body, start[own] - bounds[d], end[own] - bounds[d], found[cuts[d] : cuts[d + 1]]))
                else:
                    kept.append(body.tobytes())
            runs = pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [names.slice(first, n), pa.array(kept, pa.string()), pa.array(np.diff(edges), pa.int64()), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs)],
                names=["doc_id", "text", "n_words", "runs"],
            )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, text, n_words, runs: every text with each periodic run cut down to its first period.

    A run is a stretch of words whose smallest period repeats four times or more, over six words
    or more, and that can't be made longer.  ``runs`` lists all of them with start (word
    number from 0), length and period, by start, then period.  Words are the runs of bytes
    between ASCII white space, compared exactly; ``n_words`` counts them before the cut.  A text
    without runs stays as it is; null and empty ones are empty and have none.  Each row is
    judged by itself, so repeated rows give equal results.  Other columns are left out.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(_runs, SCHEMA)
