"""Packing documents into training windows beside their lexical neighbours.

Documents are tokenised and long ones fill whole windows alone.  What is left of each is
sorted by place: a sample of the corpus is a two-level map, and a document's place is the
sampled one that BM25 finds nearest, so related documents from all over the corpus lie together.

Stretches of that order are shards with an index each, with token weights of the whole corpus.
A seed document opens a window, the index returns unused neighbours, and they fill the window
in order of their scores; the one that doesn't fit is cut, and its rest is the next seed.  So
every window is full but for the last one of a partition, which is cut into windows whose
lengths are powers of two.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackflow.llm.text import mix
from trackflow.session import scratch_dir

WINDOW = 1024
#: Tokens of a shard.
SHARD = 1 << 20
#: Tasks get a shard each, but there are no more of them than this or the session's shuffle partitions.
PARTS = 10_000
#: Documents of the map, about.
SAMPLE = 1 << 12
K1, B = 1.2, 0.75
#: The same vocabulary twice: as ranks, which are fast, and for texts that those can't split.
RANKS, WHOLE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: The splitting rule of that vocabulary: contractions, words, numbers, other characters, white space.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
TOKENS = "doc_id long, start long, ids binary, doc_tokens long, row long"
SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def tokenizer(folder: str) -> tiktoken.Encoding:
    """Byte-level BPE from the rank file in ``folder``: a base64 token and its id on each line."""
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


#: White space too long for the splitting rule's stack.
GAP = re.compile(r"(?<!\s)\s{50000}")


@lru_cache(maxsize=2)
def _patient(folder: str) -> Tokenizer:
    found = Tokenizer.from_file(os.path.join(folder, WHOLE))
    found.encode_special_tokens = True
    return found


def token_ids(body: str, folder: str) -> np.ndarray:
    """The ids of a text, with id 0 at its end."""
    if len(body) >= 50000 and GAP.search(body):
        ids = np.array(_patient(folder).encode(body, add_special_tokens=False).ids, np.uint32)
    else:
        ids = tokenizer(folder).encode_to_numpy(body, disallowed_special=())
    return np.append(ids, np.uint32(0))


def distinct(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct token ids of each document, how often it has them, and the bounds of the documents."""
    code = np.repeat(np.arange(len(docs)) << 32, [len(d) for d in docs]) | np.concatenate(docs)
    code.sort()
    first = np.flatnonzero(np.diff(code, prepend=-1))
    code, count = code[first], np.diff(first, append=len(code))
    return (code & 0xFFFFFFFF).astype(np.uint32), count, np.searchsorted(code, np.arange(len(docs) + 1) << 32)


class Index:
    """BM25 over the token ids of some documents of a corpus.

    ``idf`` has the weight of each token id in the corpus, ``mean`` is its documents' mean length.
    Token ids that many of the documents have are kept as rows of a table, all others as postings.
    """

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean: float):
        self.n = n = len(docs)
        self.names = np.arange(n)
        size = np.array([len(d) for d in docs])
        terms, tf, self.bounds = distinct(docs)
        found = np.repeat(np.arange(n), np.diff(self.bounds))
        weight = (idf[terms] * tf / (tf + K1 * (1 - B + B * size[found] / mean))).astype(np.float32)
        count = np.bincount(terms, minlength=len(idf))
        known = np.flatnonzero(count)
        place = np.cumsum(count > 0) - 1
        count, terms = count[known], place[terms]
        self.terms = terms.astype(np.int32)  # of each document, as places among the known ones
        common = np.flatnonzero(count > max(n / 32, 8))
        self.row = np.full(len(known), -1, np.int32)
        self.row[common] = np.arange(len(common))
        many = self.row[terms] >= 0
        self.table = np.zeros((len(common), n), np.float32)
        self.table[self.row[terms[many]], found[many]] = weight[many]
        count[common] = 0
        self.known = known.astype(np.uint32)
        self.first = (np.cumsum(count) - count).astype(np.int32)
        self.count = count.astype(np.int32)
        by_term = np.argsort(terms[~many].astype(np.int32), kind="stable")
        self.docs, self.weight = found[~many][by_term].astype(np.int32), weight[~many][by_term]

    def all_scores(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The same for many queries at once, a row each; no query may be empty."""
        query = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        at = np.minimum(np.searchsorted(self.known, terms.astype(np.uint32, copy=False)), len(self.known) - 1)
        there = self.known[at] == terms
        return self._scores(at[there], query[there], len(bounds) - 1)

    def _scores(self, terms: np.ndarray, query: np.ndarray, queries: int) -> np.ndarray:
        row, count = self.row[terms], self.count[terms]
        rare = np.flatnonzero(count)
        size = count[rare]
        at = np.arange(size.sum()) + np.repeat(self.first[terms[rare]] - (np.cumsum(size) - size), size)
        place = self.docs[at] + np.repeat(query[rare] * self.n, size)
        score = np.bincount(place, self.weight[at], queries * self.n).astype(np.float64, copy=False).reshape(-1, self.n)
        common = np.flatnonzero(row >= 0)
        edges = np.searchsorted(query[common], np.arange(queries + 1))
        for q in np.flatnonzero(np.diff(edges)).tolist():
            score[q] += self.table[row[common[edges[q] : edges[q + 1]]]].sum(axis=0)
        return score

    def forget(self, used: np.ndarray) -> None:
        """Leave out documents that are no longer looked for."""
        keep = ~used[self.names]
        place = np.cumsum(keep, dtype=np.int32) - 1
        hit = keep[self.docs]
        left = np.append(0, np.cumsum(hit, dtype=np.int32))
        self.first, self.count = left[self.first], left[self.first + self.count] - left[self.first]
        self.docs, self.weight = place[self.docs[hit]], self.weight[hit]
        self.table, self.names = self.table.compress(keep, axis=1), self.names[keep]
        self.n = len(self.names)

    def neighbours(self, doc: int, used: np.ndarray) -> Iterator[int]:
        """Unused documents that share a token with one of them, best first."""
        names, few = self.names, 32  # mostly enough to fill a window
        if not len(names):
            return
        terms = self.terms[self.bounds[doc] : self.bounds[doc + 1]]
        score = self._scores(terms, np.zeros(len(terms), np.int64), 1)[0]
        score[used[names]] = 0
        if len(score) > few:
            best = np.argpartition(score, -few)[-few:]
            best = best[score[best] > 0]
            yield from names[best[np.argsort(-score[best], kind="stable")]].tolist()
            score[best] = 0
        found = np.flatnonzero(score)
        yield from names[found[np.argsort(-score[found], kind="stable")]].tolist()


def tour(docs: list[np.ndarray], idf: np.ndarray, mean: float) -> list[np.ndarray]:
    """The documents in an order in which each is followed by its nearest one of those still left."""
    index, used, at = Index(docs, idf, mean), np.zeros(len(docs), bool), 0
    order = []
    while len(order) < len(docs):
        order.append(docs[at])
        used[at] = True
        at = next(index.neighbours(at, used), int(used.argmin()))
    return order


class Map:
    """Places of documents by their nearest ones in a sample, found in two steps."""

    def __init__(self, sample: list[np.ndarray], idf: np.ndarray, mean: float):
        n = math.isqrt(len(sample))
        heads = tour(sample[:n], idf, mean)
        self.heads = Index(heads, idf, mean)
        below = [[head] for head in heads]
        for first in range(n, len(sample), 1000):
            part = sample[first : first + 1000]
            terms, _, bounds = distinct(part)
            for ids, head in zip(part, self.heads.all_scores(terms, bounds).argmax(axis=1).tolist()):
                below[head].append(ids)
        self.below = [Index(tour(docs, idf, mean), idf, mean) for docs in below]

    def places(self, docs: list[np.ndarray]) -> np.ndarray:
        """Equal for documents with the same nearest and second nearest one, close for those with the same nearest."""
        terms, _, bounds = distinct(docs)
        head = self.heads.all_scores(terms, bounds).argmax(axis=1)
        lists = np.split(terms, bounds[1:-1])
        order = np.argsort(head, kind="stable")
        place = np.empty(len(docs), np.int64)
        for own in np.split(order, np.flatnonzero(np.diff(head[order])) + 1):
            score = self.below[head[own[0]]].all_scores(np.concatenate([lists[d] for d in own]), np.append(0, np.cumsum(np.diff(bounds)[own])))
            best = score.argmax(axis=1)
            score[np.arange(len(own)), best] = -1
            place[own] = head[own[0]] << 40 | best << 20 | score.argmax(axis=1)
        return place


Piece = tuple[int, int, int]  # document of the shard, first id, number of ids


def fill(docs: list[np.ndarray], window: int, idf: np.ndarray, mean: float) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows of pieces, and the pieces of one that stayed open; no document is longer than a window."""
    done: list[list[Piece]] = []
    index = Index(docs, idf, mean)
    used = np.zeros(len(docs), bool)
    row: list[Piece] = []
    room, seed, cursor = window, -1, 0

    def put(d: int) -> None:
        """Add a document to the open window, and what doesn't fit to a new one."""
        nonlocal row, room, seed
        used[d] = True
        size = len(docs[d])
        take = min(room, size)
        row.append((d, 0, take))
        room -= take
        if not room:
            done.append(row)
            row, room, seed = [], window, -1
            if take < size:
                row, room, seed = [(d, take, size - take)], window - size + take, d

    while True:
        if seed < 0:
            while cursor < len(docs) and used[cursor]:
                cursor += 1
            if cursor == len(docs):
                return done, row
            seed = cursor
            put(cursor)
        here = len(done)
        if used[index.names].mean() > 0.25 and len(index.names) > 64:
            index.forget(used)
        for d in index.neighbours(seed, used) if seed >= 0 else ():
            put(d)
            if len(done) > here:
                break
        else:
            seed = -1  # the next document in line takes over


def powers(n: int) -> list[int]:
    """Powers of two that sum to ``n``, falling."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


def _tokens(batches: Iterator[pa.RecordBatch], folder: str, window: int) -> Iterator[pa.RecordBatch]:
    """The ids of each document in rows of a window, the last one with what is left."""
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        for first in range(0, len(batch), 1000):
            part = batch.slice(first, 1000)
            out = []
            for name, body in zip(part.column("doc_id").to_pylist(), part.column("text")):
                ids = token_ids(body.as_py() or "", folder)
                out += [(name, at, ids[at : at + window].tobytes(), len(ids)) for at in range(0, len(ids), window)]
            names, starts, bodies, sizes = zip(*out)
            yield pa.RecordBatch.from_arrays([
                pa.array(names, pa.int64()), pa.array(starts, pa.int64()), pa.array(bodies, pa.binary()), pa.array(sizes, pa.int64()),
                pa.array(np.arange(row, row + len(out))),
            ], names=["doc_id", "start", "ids", "doc_tokens", "row"])
            row += len(out)


def _ids(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(ids.as_buffer(), np.uint32) for ids in column]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each token id is; at -1, the length of all."""
    found, total = np.zeros(1 << 16, np.int64), 0
    for batch in batches:
        for ids in _ids(batch.column("ids")):
            top = int(ids.max())
            if top >= len(found):
                found = np.append(found, np.zeros(top, np.int64))
            found[ids] += 1  # once for each distinct id
            total += len(ids)
    there = np.flatnonzero(found)
    yield pa.RecordBatch.from_pydict({"token": np.append(-1, there), "n": np.append(total, found[there])})


def _spread(place: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Orders by place, and rows of the same place at random."""
    return place << 16 | (mix(row.astype(np.uint64)) >> np.uint64(48)).astype(np.int64)


def _placed(batches: Iterator[pa.RecordBatch], places: Map, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Adds each document's place in the order, and the stretch between ``edges`` that it falls in."""
    for batch in batches:
        for first in range(0, len(batch), 1000):
            part = batch.slice(first, 1000)
            place = _spread(places.places(_ids(part.column("ids"))), part.column("row").to_numpy())
            yield part.append_column("place", pa.array(place)).append_column("part", pa.array(np.searchsorted(edges, place, side="right").astype(np.int32)))


def _packed(batches: Iterator[pa.RecordBatch], window: int, idf: np.ndarray, mean: float) -> Iterator[pa.RecordBatch]:
    sequence = 1 << 62 | TaskContext.get().partitionId() << 33  # apart from the rows of whole windows
    names: list[int | None] = []
    docs: list[np.ndarray] = []

    def flush(end: bool) -> Iterator[pa.RecordBatch]:
        nonlocal names, docs, sequence
        done, open_row = fill(docs, window, idf, mean)
        if end and open_row:
            sizes = powers(sum(n for _, _, n in open_row))
            row: list[Piece] = []
            for d, at, n in open_row:
                while n:
                    take = min(n, sizes[0] - sum(x[2] for x in row))
                    row.append((d, at, take))
                    at, n = at + take, n - take
                    if sum(x[2] for x in row) == sizes[0]:
                        done.append(row)
                        row = []
                        sizes.pop(0)
            open_row = []
        # Documents with a piece in the open window wait for the next shard, with the start they had.
        flat = [(d, at, n, sequence + s, sum(x[2] for x in row[:i])) for s, row in enumerate(done) for i, (d, at, n) in enumerate(row)]
        sequence += len(done)
        yield pa.RecordBatch.from_arrays([
            pa.array([names[f[0]] for f in flat], pa.int64()), pa.array([offsets[f[0]] + f[1] for f in flat], pa.int64()),
            pa.array([docs[f[0]][f[1] : f[1] + f[2]].tobytes() for f in flat], pa.binary()), pa.array([sizes_of[f[0]] for f in flat], pa.int64()),
            pa.array([f[3] for f in flat], pa.int64()), pa.array([f[4] for f in flat], pa.int64()),
        ], names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
        kept = [(names[d], offsets[d] + at, sizes_of[d], docs[d][at : at + n]) for d, at, n in open_row]
        names, offsets[:], sizes_of[:], docs = [k[0] for k in kept], [k[1] for k in kept], [k[2] for k in kept], [k[3] for k in kept]

    offsets: list[int] = []
    sizes_of: list[int] = []
    held = 0
    for batch in batches:
        for name, start, size, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens")), _ids(batch.column("ids"))):
            names.append(name)
            docs.append(ids)
            offsets.append(start)
            sizes_of.append(size)
            held += len(ids)
            if held >= SHARD:
                yield from flush(False)
                held = sum(map(len, docs))
    if docs:
        yield from flush(True)


def pack(docs: DataFrame, folder: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece: doc_id, start, ids, doc_tokens, sequence_id, offset.

    ``ids`` are little-endian unsigned 32-bit token ids of the document from ``start`` on; each
    document ends with id 0, and an empty or null text is that id alone.  ``offset`` is the
    place in the sequence.  Each id of each row is in exactly one piece, repeated rows
    included.  ``folder`` holds the vocabulary (default: the environment's TOKENIZER_DIR).

    The token ids are written to the session's checkpoint folder first.  Neighbours are looked
    for in shards of about a million tokens, after documents were sorted by what they share.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    spark = docs.sparkSession
    path = scratch_dir(spark, "tokens")
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    texts.mapInArrow(lambda batches: _tokens(batches, folder, window), TOKENS).write.parquet(path, compression="snappy")
    tokens = spark.read.schema(TOKENS).parquet(path)
    full = F.octet_length("ids") == 4 * window
    whole = tokens.where(full).select("doc_id", "start", "ids", "doc_tokens", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = tokens.where(~full)

    counts = rest.select("ids").mapInArrow(_frequencies, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    count = dict(zip(counts.column("token").to_pylist(), counts.column("n").to_pylist()))
    n = count.get(0, 0)  # each document ends with this id
    if not n:
        return whole
    mean = count.pop(-1) / n
    df = np.zeros(max(count) + 1)
    df[list(count)] = list(count.values())
    idf = np.log1p((n - df + 0.5) / (df + 0.5))
    sample = _ids(rest.where(F.pmod(F.xxhash64("row"), F.lit(n)) < 2 * SAMPLE).select("ids").toArrow().column("ids"))
    places = Map(sample[::2] or [np.zeros(1, np.uint32)], idf, mean)
    # The places of as many others tell where to cut the order into equal parts, so that documents are placed only once.
    others = sample[1::2] or [np.zeros(1, np.uint32)]
    order = np.sort(_spread(places.places(others), np.arange(len(others))))
    parts = min(int(mean * n) // SHARD + 1, max(PARTS, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    edges = order[np.arange(1, parts) * len(order) // parts]
    near = rest.mapInArrow(lambda batches: _placed(batches, places, edges), f"{TOKENS}, place long, part int")
    near = near.repartitionById(parts, F.col("part")).sortWithinPartitions("place", "row")
    return whole.unionByName(near.mapInArrow(lambda batches: _packed(batches, window, idf, mean), SCHEMA))
