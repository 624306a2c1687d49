"""Connected components of an undirected graph given as DataFrames.

Alternating Large-Star and Small-Star rounds (Kiveris, Lattanzi, Mirrokni,
Rastogi, Vassilvitskii, "Connected Components in MapReduce and Beyond",
SoCC 2014) turn every component into a star around its smallest node in
O(log n) rounds.  Each round is a grouped min plus a join.  The min is
aggregated partially, and the join deals each node's edges over several slots,
so no task holds all edges of a hub.  Lineage is cut every round with a
reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.session import checkpoint_root

#: Join keys over which the rows of one node or component are spread.
SLOTS = 64


def with_group_value(rows: DataFrame, key: str, other: str, value: Column) -> DataFrame:
    """Add the aggregate ``value`` over each ``key`` to all of its rows, without gathering them.

    Rows get a slot by the hash of ``other``.  The aggregate is copied once per slot that its
    key uses, at most ``SLOTS`` times, and joined by key and slot.  The join is never a broadcast:
    the driver would keep one table for every join of a long job.
    """
    slotted = rows.withColumn("_slot", F.pmod(F.xxhash64(other), F.lit(SLOTS)))
    values = slotted.groupBy(key).agg(value, F.collect_set("_slot").alias("_slots"))
    return slotted.join(values.withColumn("_slot", F.explode("_slots")).drop("_slots").hint("merge"), [key, "_slot"]).drop("_slot")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _normalize(edges: DataFrame) -> DataFrame:
    """Undirected edges stored once as (src < dst), no self loops, no repeats."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    linked = with_group_value(_both_ways(edges), "src", "dst", F.min("dst").alias("m")).where(F.col("dst") > F.col("src"))
    return _normalize(linked.select(F.col("dst").alias("src"), F.least("m", "src").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges).where(F.col("dst") < F.col("src"))
    linked = with_group_value(d, "src", "dst", F.min("dst").alias("m"))
    # The least neighbour itself is linked with the node, all others with the least neighbour.
    end = F.when(F.col("dst") == F.col("m"), F.col("src")).otherwise(F.col("dst"))
    return _normalize(linked.select(end.alias("src"), F.col("m").alias("dst")))


def _differ(a: DataFrame, b: DataFrame) -> bool:
    """Whether two edge sets of equal size differ: one full outer join, stopped at the first difference."""
    joined = a.withColumn("_a", F.lit(True)).join(b.withColumn("_b", F.lit(True)), ["src", "dst"], "full_outer")
    return joined.where(F.col("_a").isNull() | F.col("_b").isNull()).limit(1).count() > 0


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """node, component, size: component is the smallest node of its connected component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``.  Nodes
    without edges form components of size 1.  Rounds repeat until the edge
    set stops changing; ``max_rounds`` only guards against a runaway loop.
    """
    checkpoint_root(nodes.sparkSession)
    current = _normalize(edges).checkpoint()
    size = current.count()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        nxt_size = nxt.count()
        changed = nxt_size != size or _differ(current, nxt)
        current, size = nxt, nxt_size
        if not changed:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = _both_ways(current).groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.col("src")).alias("component")
    )
    labelled = nodes.distinct().join(labels.hint("merge"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    return with_group_value(labelled, "component", "node", F.count(F.lit(1)).alias("size")).select("node", "component", "size")
