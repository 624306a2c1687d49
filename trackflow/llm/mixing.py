"""Mixing sources to target weights over a tree of domains, languages and sources.

A token budget flows down the tree.  At each node it is divided among the children by their
weights, but no child gets more than its subtree can give within the allowed epochs.  What
a child can't use goes to its siblings; only what all of them can't use is missing further
up, where the parent's own siblings take it.  Each source then gives whole epochs and, for the
rest of its budget, the first documents of a seeded order.

All of it is DataFrame operations.  Documents are never brought into one order: their
token counts are summed by ranges of a seeded hash, and only the range in which a budget
ends is looked at row by row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.operators.joins import join_dimension
from trackflow.session import checkpoint_root

#: Bits of the seeded hash that number its ranges.
RANGE_BITS = 12


def words(text: str = "text") -> Column:
    """Number of words of a text, at least 1."""
    return F.greatest(F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)), F.lit(1)).cast("long")


def share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Divide ``given`` among the nodes of each parent by ``weight``, none above its ``capacity``.

    Adds ``amount``.  In order of capacity per weight, the first node that doesn't reach its
    capacity tells the amount per weight that all the later ones get too.  Nodes without
    weight get nothing.
    """
    full_at = F.when(F.col("weight") > 0, F.col("capacity") / F.nullif("weight", F.lit(0.0))).otherwise(float("inf"))
    order = Window.partitionBy(*parent).orderBy("full_at", "node")
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    found = nodes.withColumn("full_at", full_at).withColumn("level", (F.col("given") - before) / F.nullif(left, F.lit(0.0)))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.greatest("level", F.lit(0.0)))).over(Window.partitionBy(*parent))
    amount = F.when(F.col("weight") <= 0, 0.0).when(F.col("rate").isNull(), F.col("capacity")).otherwise(F.least("capacity", F.col("rate") * F.col("weight")))
    return found.withColumn("rate", level).withColumn("amount", amount).drop("full_at", "level", "rate")


def budgets(leaves: DataFrame, levels: list[str], weights: Mapping[str, float], tokens: float | None, epochs: int) -> DataFrame:
    """The token ``amount`` of each leaf; ``leaves`` has the levels and ``tokens``.

    ``weights`` maps a path such as ``web/en`` or a plain name such as ``en`` to its weight
    among its siblings.  Other nodes weigh their natural share of their siblings' tokens.
    """
    total = F.sum("tokens").over(Window.partitionBy())
    given = leaves.select(F.lit(0).alias("root"), (total if tokens is None else F.lit(float(tokens))).cast("double").alias("given")).distinct()
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))]) if weights else F.lit(None).cast("map<string,double>")

    def named(depth: int) -> Column:
        """The weight that a node at this depth was given, if any."""
        return F.coalesce(F.try_element_at(known, F.concat_ws("/", *levels[:depth])), F.try_element_at(known, F.col(levels[depth - 1])))

    # A leaf below a node without weight can't be given anything, so it is no capacity for the nodes above.
    without = F.least(F.lit(1.0), *[named(depth) for depth in range(1, len(levels) + 1)]) <= 0
    leaves = leaves.withColumn("usable", F.when(without, 0).otherwise(F.col("tokens")))
    for depth, level in enumerate(levels, 1):
        parent, path = ["root", *levels[: depth - 1]], levels[:depth]
        nodes = leaves.groupBy(F.lit(0).alias("root"), *path).agg(F.sum("tokens").cast("double").alias("size"), F.sum("usable").cast("double").alias("usable"))
        nodes = nodes.withColumn("capacity", F.col("usable") * epochs).withColumn("node", F.col(level))
        natural = F.col("size") / F.sum("size").over(Window.partitionBy(*parent))
        nodes = nodes.withColumn("weight", F.greatest(F.coalesce(named(depth), natural), F.lit(0.0))).join(given, parent)
        given = share_out(nodes, parent).select("root", *path, F.col("amount").alias("given"))
    return given.drop("root").withColumnRenamed("given", "amount")


def mix(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, float], tokens: float | None = None,
    epochs: int = 2, seed: int = 1, cost: Column | None = None,
) -> DataFrame:
    """The chosen documents with all their columns and ``epoch`` (from 0), one row per use.

    ``levels`` names the tree from the top, such as domain, language, source.  ``tokens`` is
    the whole budget, by default as many as the documents have, and ``cost`` counts a
    document's tokens, by default its words.  No document is used more than ``epochs`` times.
    A budget that ends inside a document leaves it out.  Null level values form a node of
    their own, named by the empty string.  Rows equal in id and text are chosen together.  A
    column of ``docs`` that is called ``epoch`` is replaced.
    """
    checkpoint_root(docs.sparkSession)
    names = [f"level_{i}" for i in range(len(levels))]
    keys = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values())]
    identity = F.xxhash64(F.col("doc_id"), F.col("text")).alias("identity")
    counted = docs.select(*keys, identity, (words() if cost is None else cost).alias("tokens")).checkpoint()

    leaves = counted.groupBy(*names).agg(F.sum("tokens").alias("tokens")).checkpoint()
    plan = budgets(leaves, names, weights, tokens, epochs).join(leaves, names)
    plan = plan.withColumn("whole", F.least(F.floor(F.col("amount") / F.col("tokens")), F.lit(epochs)).cast("int"))
    plan = plan.select(*names, "whole", (F.col("amount") - F.col("whole") * F.col("tokens")).alias("rest")).checkpoint()

    place = F.xxhash64(F.lit(seed), F.col("whole"), F.col("identity"))
    spread = F.shiftright("place", 64 - RANGE_BITS)
    placed = join_dimension(counted, plan, names, "inner").withColumn("place", place).withColumn("range", spread)
    sums = placed.groupBy(*names, "range", "rest").agg(F.sum("tokens").alias("tokens"))
    so_far = F.sum("tokens").over(Window.partitionBy(*names).orderBy("range"))
    ends = sums.withColumn("so_far", so_far).where(F.col("so_far") > F.col("rest"))
    ends = ends.groupBy(*names).agg(F.min_by(F.struct("range", (F.col("so_far") - F.col("tokens")).alias("before")), "range").alias("end"))
    ends = ends.select(*names, F.col("end.range").alias("range"), F.col("end.before").alias("before"))
    inside = join_dimension(placed, ends, [*names, "range"], "inner")
    reached = F.col("before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    last = inside.withColumn("reached", reached).where(F.col("reached") <= F.col("rest")).groupBy(*names).agg(F.max("place").alias("last"))
    plan = plan.join(ends.select(*names, F.col("range").alias("end_range")), names, "left").join(last, names, "left").checkpoint()

    rows = docs.drop("epoch").select(F.struct("*").alias("row"), *keys, identity)
    rows = join_dimension(rows, plan, names, "inner").withColumn("place", place)
    first = (F.col("rest") > 0) & (F.col("end_range").isNull() | (spread < F.col("end_range")) | F.coalesce(F.col("place") <= F.col("last"), F.lit(False)))
    uses = F.col("whole") + F.when(first, 1).otherwise(0)
    return rows.withColumn("uses", uses).where("uses > 0").select("row.*", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)).alias("epoch"))
