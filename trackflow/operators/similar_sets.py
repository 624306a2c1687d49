"""The most similar sets for every set, exactly, without a row for every pair.

Equal sets are searched for once.  The sets are dealt to blocks, and each task compares the sets of
two blocks by counting the members that they share; only the nearest ones of each set leave the
task.  What is shuffled is the sets, once for each block, however many of them share a member.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.session import checkpoint_root

#: Sets and members of a block, on average.
BLOCK_SETS, BLOCK_MEMBERS = 8_192, 1_000_000
#: Sets of a block that are compared with the other block at a time.
FIRST_SETS = 20


def _first(df: DataFrame, n: int, by: list[str], *order: Column | str) -> DataFrame:
    """The first ``n`` rows of each group, found among each task's rows before they are shuffled."""
    number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_n", number).where(F.col("_n") <= n).drop("_n")


def _nearest_in_blocks(k: int, step: int) -> Callable[[pa.Table], pa.Table]:
    """Finds, for each set of two blocks, the ``k`` nearest sets of the other block (or of the only one)."""

    def compare(own: tuple[np.ndarray, ...], others: tuple[np.ndarray, ...], n_members: int) -> list[np.ndarray]:
        (keys, sizes, members), (other_keys, other_sizes, other_members) = own, others
        holders = np.repeat(np.arange(len(other_keys)), other_sizes)[np.argsort(other_members, kind="stable")]
        held = np.bincount(other_members, minlength=n_members)
        starts, ends = np.cumsum(held) - held, np.cumsum(sizes)
        found = []
        for at in range(0, len(keys), step):
            size = sizes[at : at + step]
            asked = members[ends[at] - sizes[at] : ends[at + len(size) - 1]]
            n = held[asked]
            row = np.repeat(np.repeat(np.arange(len(size)), size), n)
            holder = holders[np.arange(n.sum()) + np.repeat(starts[asked] - np.cumsum(n) + n, n)]
            shared = np.bincount(row * len(other_keys) + holder, minlength=len(size) * len(other_keys)).reshape(len(size), -1)
            either = size[:, None] + other_sizes - shared
            similarity = shared / either
            kth = max(len(other_keys) - k, 0)
            least = np.partition(similarity, kth, axis=1)[:, kth]
            row, other = np.nonzero((shared > 0) & (similarity >= least[:, None]))
            order = np.lexsort((other_keys[other], -similarity[row, other], row))
            row, other = row[order], other[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, other = row[best], other[best]
            found.append(np.stack([keys[at + row], other_keys[other], shared[row, other], either[row, other]]))
        return found

    def nearest(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = table["members"].combine_chunks()
        names, members = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        keys, blocks, sizes = table["key"].to_numpy(), table["block"].to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
        parts = [(keys[blocks == b], sizes[blocks == b], members[np.repeat(blocks == b, sizes)]) for b in np.unique(blocks)]
        # The task of a pair of blocks may find one of them empty; that block meets itself elsewhere.
        alone = table["a"][0] == table["b"][0]
        sides = [(parts[0], parts[0])] if alone else [(parts[0], parts[1]), (parts[1], parts[0])] if len(parts) == 2 else []
        found = [f for own, others in sides for f in compare(own, others, len(names))]
        columns = np.concatenate(found, axis=1) if found else np.empty((4, 0), np.int64)
        return pa.table(dict(zip(("key", "other", "shared", "all_members"), columns.astype(np.int64))))

    return nearest


def nearest_sets(sets: DataFrame, k: int) -> DataFrame:
    """id, rank, other_id, shared, similarity: for each set the ``k`` others that are most similar to it.

    ``sets`` has a unique ``id`` and ``members``, an array of distinct values without nulls.
    Similarity is the number of shared members divided by that of members of either set.  Ranks
    have no ties: equal ones go to the smaller ``other_id``.  Sets that share nothing are never
    neighbours, so a set can have fewer than ``k``, and an empty one has none.
    """
    checkpoint_root(sets.sparkSession)
    members = F.array_sort("members")
    named = sets.where(F.size("members") > 0).select("id", members.alias("members"), F.sha2(F.to_json(F.struct(members.alias("m"))), 256).alias("hash")).checkpoint()
    # Of equal sets, only the first k + 1 can be among anyone's k nearest.
    few = _first(named, k + 1, ["hash"], "id")
    classes = few.groupBy("hash").agg(F.first("members").alias("members"), F.array_sort(F.collect_list("id")).alias("ids"))
    # Numbered in the order of their first ids, which also settles ties.
    distinct = classes.orderBy(F.col("ids")[0]).withColumn("key", F.monotonically_increasing_id()).checkpoint()

    postings = distinct.select("key", F.explode("members").alias("member"))
    numbers = postings.select("member").distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint()
    n_sets, n_members = distinct.agg(F.count("key"), F.coalesce(F.sum(F.size("members")), F.lit(0))).first()
    blocks = max(1, -(-n_sets // BLOCK_SETS), -(-n_members // BLOCK_MEMBERS))
    numbered = postings.join(numbers, "member").groupBy("key").agg(F.collect_list("number").alias("members"))
    dealt = numbered.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    met = dealt.withColumn("_with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = met.select("key", "members", "block", F.least("block", "_with").alias("a"), F.greatest("block", "_with").alias("b"))
    near = met.groupBy("a", "b").applyInArrow(_nearest_in_blocks(k + 1, FIRST_SETS), "key long, other long, shared long, all_members long")

    near = _first(near.withColumn("similarity", F.col("shared") / F.col("all_members")), k + 1, ["key"], F.desc("similarity"), "other")
    near = _first(near.join(distinct.select(F.col("key").alias("other"), F.explode("ids").alias("other_id")), "other"), k + 1, ["key"], F.desc("similarity"), "other_id")
    one = F.struct((-F.col("similarity")).alias("order"), "other_id", "shared", "similarity")
    lists = near.groupBy("key").agg(F.array_sort(F.collect_list(one)).alias("near"))
    lists = lists.join(distinct.select("key", "hash"), "key")
    rest = F.slice(F.filter("near", lambda x: x["other_id"] != F.col("id")), 1, k)
    found = named.select("id", "hash").join(lists, "hash").select("id", F.posexplode(rest).alias("_at", "_near"))
    return found.select("id", (F.col("_at") + 1).alias("rank"), "_near.other_id", "_near.shared", "_near.similarity")
