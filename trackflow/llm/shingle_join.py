"""Groups of documents whose word shingles overlap, found by partition signatures.

Two sets with a Jaccard similarity of at least ``t`` differ in at most (1 - t) / t of either
one's elements.  PartEnum (Arasu, Ganti, Kaushik, 2006) splits the domain of shingle
hashes into more parts than that: then some part holds the same shingles in both, and its
hash is a signature that they share.  The number of parts follows the size, in bands; a set
also signs for the band above if a partner could be there.

A set has more parts than can differ, so a partner shares not one signature but a known
number.  Sets that share fewer with all others together are done.  The others only keep
their rarest signatures, just enough that partners still meet, and what they connect are
candidates.  Links between candidates are settled on the exact shingle sets.

Documents with equal sets are one set throughout, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.llm import exchange, text
from trackflow.operators.graph import SLOTS, connected_components, with_group_value
from trackflow.session import checkpoint_root

#: Sets up to this size have one part per shingle.  Larger ones have PARTS parts per element of
#: the largest set of their band; the chance that too few of them are filled is below 1e-11.
SMALL, PARTS = 200, 0.4
#: Candidates compared in one go; larger groups of them are compared by pairs of blocks.
BLOCK = 2048
_SETS = "row_id long, row_hash int, n_shingles long, set_key long"
_SENT, _SHARED, _KEPT = ["sig", "set", "need"], ["set", "sig", "need", "count"], ["sig", "set"]


def shingle_sets(data: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each document's ``k``-word shingles, and their n + 1 bounds.

    A document with fewer words has one shingle of all of them.
    """
    data = text.LOWER[data]
    start, end, edges = text.words(data, bounds)
    h = text.hash_spans(data, start, end)
    rolled = text.roll(h, k)
    sets = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        own = np.sort(rolled[a : b - k + 1]) if b - a >= k else text.roll(h[a:b], b - a) if b > a else h[:0]
        sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) > 1 else own)
    return np.concatenate([h[:0], *sets]), np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))


def set_keys(h: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One hash for each whole set; 0 for an empty one."""
    out = np.zeros(len(edges) - 1, np.uint64)
    full = np.flatnonzero(np.diff(edges))
    if len(full):
        out[full] = text.mix(np.add.reduceat(text.mix(h), edges[full]) + np.diff(edges)[full].astype(np.uint64))
    return out.view(np.int64)


def signatures(h: np.ndarray, edges: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(signature, set number, need) for the sets' own bands, then for the bands above.

    ``need`` is how many of these signatures any partner shares; its top bit tells the two apart.
    """
    size = np.diff(edges)
    differ = np.floor(size * (1 - similarity) / similarity + 1e-9).astype(np.int64)
    width = -2 * np.log(similarity)
    band = np.floor(np.log(np.maximum(size, 1)) / width + 1e-9).astype(np.int64)
    for above in (0, 1):
        level = band + above
        top = np.exp((level + 1) * width)
        signs = (differ > 0) & ((above == 0) | (size / similarity + 1 >= np.exp(level * width)))
        parts = np.where(top <= SMALL, 2.0**32, np.ceil(top * PARTS)).astype(np.uint64)
        inside = np.flatnonzero(np.repeat(signs, size))
        if not len(inside):
            continue
        own = np.repeat(np.arange(len(size)), size)[inside]
        part = ((h[inside] >> np.uint64(32)) * parts[own]) >> np.uint64(32)
        # Hashes of a set are sorted, so the shingles of a part stand together.
        new = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (own[1:] != own[:-1]))))
        own = own[new]
        salt = text.mix(level.astype(np.uint64) + np.uint64(1))[own]
        sig = text.mix(np.add.reduceat(text.mix(h[inside] + np.uint64(1)), new) + salt)
        need = np.clip(np.bincount(own, minlength=len(size)) - differ, 1, 2**15 - 1)
        yield sig, own, (need[own] + (above << 15)).astype(np.uint16)


def _documents(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, keys = [], []
        for _, data, bounds in text.pieces(*text.texts(batch.column("text"))):
            h, edges = shingle_sets(data, bounds, k)
            n.append(np.diff(edges))
            keys.append(set_keys(h, edges))
        yield pa.RecordBatch.from_pydict({
            "row_id": batch.column("row_id"), "row_hash": batch.column("row_hash"),
            "n_shingles": np.concatenate([np.zeros(0, np.int64), *n]), "set_key": np.concatenate([np.zeros(0, np.int64), *keys]),
        })


def _sign(batches: Iterator[pa.RecordBatch], k: int, similarity: float, buckets: int) -> Iterator[pa.RecordBatch]:
    parts: list[tuple[np.ndarray, ...]] = []
    seen = np.zeros(0, np.int64)

    def flush() -> pa.RecordBatch:
        sig, sets, need = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        order = np.argsort(sig)
        sig = sig[order]
        return exchange.ship(_SENT, exchange.cuts(sig, buckets), sig=sig.astype(np.uint32), set=sets[order], need=need[order])

    for batch in batches:
        for _, data, bounds in text.pieces(*text.texts(batch.column("text"))):
            h, edges = shingle_sets(data, bounds, k)
            keys = set_keys(h, edges)
            # Copies sign once per task.
            _, first = np.unique(keys, return_index=True)
            first = np.sort(first[~np.isin(keys[first], seen)])
            seen = np.concatenate((seen, keys[first]))
            size = np.diff(edges)[first]
            pick = np.zeros(len(h) + 1, np.int32)
            np.add.at(pick, edges[first], 1)
            np.add.at(pick, edges[first + 1], -1)
            h, edges = h[np.cumsum(pick[:-1]) > 0], np.concatenate(([0], np.cumsum(size)))
            parts += [(sig, keys[first[own]], need) for sig, own, need in signatures(h, edges, similarity)]
            if sum(len(p[0]) for p in parts) > exchange.FLUSH:
                yield flush()
    if parts:
        yield flush()


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows begin that differ from the row before."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def _shared(table: pa.Table, buckets: int) -> pa.Table:
    """Signatures of more than one set, sent on to their sets."""
    sig, sets, need = (exchange.arrays(table, n, t) for n, t in zip(_SENT, (np.uint32, np.int64, np.uint16)))
    order = np.argsort(sig, kind="stable")
    sig = sig[order]
    close = np.zeros(len(sig), bool)  # most signatures are alone and can be dropped at once
    same = sig[1:] == sig[:-1]
    close[1:] |= same
    close[:-1] |= same
    order, sig = order[close], sig[close]
    sets, need = sets[order], need[order]
    order = np.lexsort((sets, sig))
    sig, sets, need = sig[order], sets[order], need[order]
    once = _new(sig, sets)
    sig, sets, need = sig[once], sets[once], need[once]
    start = np.flatnonzero(_new(sig))
    count = np.diff(np.append(start, len(sig)))
    count = np.repeat(count, count)
    several = count > 1
    sig = sig[several].astype(np.uint64) | np.uint64(table.column("bucket")[0].as_py() << 32)
    order, bounds = exchange.owner_order(sets[several], buckets)
    return pa.Table.from_batches([exchange.ship(_SHARED, bounds, set=sets[several][order], sig=sig[order], need=need[several][order], count=count[several][order].astype(np.uint32))])


def _rarest(table: pa.Table, buckets: int) -> pa.Table:
    """Of sets that share enough signatures, the rarest ones that partners must meet in."""
    sets, sig, need, count = (exchange.arrays(table, n, t) for n, t in zip(_SHARED, (np.int64, np.uint64, np.uint16, np.uint32)))
    above = need >> 15
    order = np.lexsort((sig, count, above, sets))
    sets, sig, need, above = sets[order], sig[order], (need[order] & 0x7FFF).astype(np.int64), above[order]
    start = np.flatnonzero(_new(sets, above))
    n = np.diff(np.append(start, len(sets)))
    rank = np.arange(len(sets)) - np.repeat(start, n)
    kept = rank <= np.repeat(n, n) - need
    sig = text.mix(sig[kept])
    order = np.argsort(sig)
    return pa.Table.from_batches([exchange.ship(_KEPT, exchange.cuts(sig[order], buckets), sig=sig[order], set=sets[kept][order])])


def _candidates(table: pa.Table) -> pa.Table:
    """Connect the sets of each signature with the first of them."""
    sig, sets = exchange.arrays(table, "sig", np.uint64), exchange.arrays(table, "set", np.int64)
    order = np.lexsort((sets, sig))
    sig, sets = sig[order], sets[order]
    new = _new(sig)
    first = sets[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(sig) else sets
    pairs = np.unique(np.stack((first[~new], sets[~new]), axis=1), axis=0) if len(sig) else np.zeros((0, 2), np.int64)
    return pa.table({"src": pairs[:, 0], "dst": pairs[:, 1]})


def link(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set, the number of the first set that it is connected with by links.

    The set that shares most with all others goes first.  As soon as all are connected, no
    further comparison can change anything.
    """
    n = len(sets)
    size = np.array([len(s) for s in sets])
    group = np.arange(n)
    h, owner = np.concatenate(sets), np.repeat(np.arange(n), size)
    order = np.argsort(h, kind="stable")
    start = np.flatnonzero(_new(h[order]))
    count = np.diff(np.append(start, len(h)))
    owner_of, at = owner[order], np.empty(len(h), np.int64)
    at[order] = np.repeat(np.arange(len(start)), count)  # which distinct shingle each one is
    edges = np.concatenate(([0], np.cumsum(size)))
    central = np.add.reduceat(count[at], edges[:-1])
    percent = round(100 * similarity)
    for x in np.argsort(-central, kind="stable").tolist():
        own = at[edges[x] : edges[x + 1]]
        own = own[count[own] > 1]
        if not len(own):
            continue
        reach = np.repeat(start[own] - np.concatenate(([0], np.cumsum(count[own])[:-1])), count[own])
        common = np.bincount(owner_of[reach + np.arange(len(reach))], minlength=n)
        linked = 100 * common >= percent * (size[x] + size - common)
        linked[x] = True
        joined = np.unique(group[linked])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
            if not group.any():
                break
    return group


def _settle(table: pa.Table, similarity: float) -> pa.Table:
    table = table.sort_by([("component", "ascending"), ("low", "ascending"), ("high", "ascending"), ("set_key", "ascending")])
    keys = [table.column(c).to_numpy() for c in ("component", "low", "high")]
    start = np.append(np.flatnonzero(_new(*keys)), len(table))
    names, bodies = table.column("set_key").to_numpy(), table.column("shingles").to_pylist()
    src, dst = [], []
    for a, b in zip(start[:-1].tolist(), start[1:].tolist()):
        group = link([np.frombuffer(x, np.uint64) for x in bodies[a:b]], similarity)
        src.append(names[a:b])
        dst.append(names[a:b][group])
    return pa.table({"src": np.concatenate(src), "dst": np.concatenate(dst)})


def _bodies(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = []
        for _, data, bounds in text.pieces(*text.texts(batch.column("text"))):
            h, edges = shingle_sets(data, bounds, k)
            sets += [h[a:b].tobytes() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
        yield pa.RecordBatch.from_pydict({"set_key": batch.column("set_key"), "component": batch.column("component"), "size": batch.column("size"), "shingles": pa.array(sets, pa.binary())})


def _grouped(docs: DataFrame, k: int, similarity: float) -> DataFrame:
    """row_id, row_hash, n_shingles and ``first``, the keys of the row that stands for the group."""
    # Joins are merged, not broadcast: what the driver holds doesn't grow with the documents.
    spark = docs.sparkSession
    checkpoint_root(spark)
    buckets = exchange.bucket_count(spark)
    rows = exchange.keyed(docs)
    sets = rows.select("text", *exchange.ROW).mapInArrow(lambda b: _documents(b, k), _SETS).checkpoint()

    sent = docs.select("text").mapInArrow(lambda b: _sign(b, k, similarity, buckets), exchange.schema(_SENT))
    shared = exchange.per_bucket(sent, lambda t: _shared(t, buckets), exchange.schema(_SHARED))
    kept = exchange.per_bucket(shared, lambda t: _rarest(t, buckets), exchange.schema(_KEPT))
    edges = exchange.per_bucket(kept, _candidates, "src long, dst long").distinct().checkpoint()
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    groups = connected_components(nodes, edges).withColumnsRenamed({"node": "set_key"})

    one = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min(F.struct(*exchange.ROW)).alias("row"))
    chosen = one.join(groups.hint("merge"), "set_key").select("row.*", "set_key", "component", "size").checkpoint()
    bodies = rows.join(chosen.hint("merge"), exchange.ROW).dropDuplicates(["set_key"]).select("text", "set_key", "component", "size").mapInArrow(
        lambda b: _bodies(b, k), "set_key long, component long, size long, shingles binary"
    )
    # A large group is cut into blocks, and each two of them are compared in one task.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    other = F.explode(F.when(blocks == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), blocks - 1), F.col("block"))))
    tasks = bodies.withColumn("block", F.pmod(F.xxhash64("set_key"), blocks).cast("int")).select("*", other.alias("other"))
    tasks = tasks.select("set_key", "component", "shingles", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    tasks = tasks.withColumn("bucket", F.pmod(F.xxhash64("component", "low", "high"), F.lit(buckets)).cast("int"))
    links = exchange.per_bucket(tasks, lambda t: _settle(t, similarity), "src long, dst long").where("src != dst").checkpoint()
    linked = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links).select(F.col("node").alias("set_key"), "component")

    own = F.struct(F.coalesce(F.nullif("row_id", F.lit(exchange.NO_ID)), F.lit(2**63 - 1)).alias("id"), "row_hash", "row_id")
    # Copies of one text may be very many: their rows are spread over slots, as in the components.
    sets = sets.withColumn("slot", F.pmod(F.xxhash64(*exchange.ROW), F.lit(SLOTS)))
    smallest = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min(own).alias("first"), F.collect_set("slot").alias("slots"))
    smallest = smallest.join(linked.hint("merge"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    names = with_group_value(smallest, "component", "set_key", F.min("first").alias("group_first"))
    names = names.select("set_key", "group_first", F.explode("slots").alias("slot")).checkpoint()
    # Empty sets get keys of their own, so that they don't meet in one task.
    key = F.when(F.col("n_shingles") > 0, F.col("set_key")).otherwise(F.xxhash64("row_id"))
    found = sets.withColumn("set_key", key).join(names.hint("merge"), ["set_key", "slot"], "left")
    return found.select(*exchange.ROW, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("group_first")).otherwise(own).alias("first"))


def similar_groups(docs: DataFrame, k: int = 5, similarity: float = 0.8) -> DataFrame:
    """doc_id, n_shingles, component_id of every row.

    Texts are lower-cased (A-Z) and cut at ASCII white space into words; a document is the
    set of its ``k``-word shingles, or of all its words as one if it has fewer.  Two documents
    are linked when their sets' Jaccard similarity is at least ``similarity`` (in whole
    percent, 0.5 or more), and ``component_id`` is the smallest id that links lead to.
    Documents without words have an empty set and no links; null texts count as such.  Null
    ids are never chosen while there is another.
    """
    found = _grouped(docs, k, similarity)
    return found.select(exchange.doc_id(), "n_shingles", F.nullif("first.row_id", F.lit(exchange.NO_ID)).alias("component_id"))


def one_of_each(docs: DataFrame, k: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that stand for their groups (see :func:`similar_groups`), with all columns.

    The row with the smallest id stays, and of rows equal in id and text one.  Rows without words all stay.
    """
    first = _grouped(docs, k, similarity).where("row_id = first.row_id and row_hash = first.row_hash").select(*exchange.ROW).distinct()
    rows = exchange.keyed(docs, F.struct(*docs.columns).alias("row")).drop("text")
    return rows.join(first, exchange.ROW, "left_semi").dropDuplicates(exchange.ROW).select("row.*")
