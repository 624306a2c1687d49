"""Order-dependent operators per group that stay safe when one group is huge.

A window partitioned by a hot group key (one playlist holding a third of all
snapshots) would put that whole group into one task.  These helpers split
each group into order buckets (for example capture days): the window runs per
(group, bucket), and a small per-bucket summary carries the state across
bucket boundaries.  Results equal the single-window answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_group(
    rows: DataFrame, group: str, order: list[str], bucket: Column, carry: list[str]
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: the values of the previous row of the group.

    ``order`` must be unique within a group and ``bucket`` a non-decreasing
    function of it.  The first row of a group gets nulls.
    """
    keyed = rows.withColumn("_bucket", bucket).withColumn("_o", F.struct(*order))
    w = Window.partitionBy(group, "_bucket").orderBy("_o")
    inside = keyed.select(
        "*", *[F.lag(c).over(w).alias(f"_in_{c}") for c in carry], F.row_number().over(w).alias("_rn")
    )
    last = keyed.groupBy(group, "_bucket").agg(F.max(F.struct("_o", *carry)).alias("_last"))
    wb = Window.partitionBy(group).orderBy("_bucket")
    carried = last.select(
        group, "_bucket", *[F.lag(F.col(f"_last.{c}")).over(wb).alias(f"_before_{c}") for c in carry]
    )
    joined = inside.join(carried, [group, "_bucket"], "left")
    return joined.select(
        *rows.columns,
        *[
            F.when(F.col("_rn") == 1, F.col(f"_before_{c}")).otherwise(F.col(f"_in_{c}")).alias(f"prev_{c}")
            for c in carry
        ],
    )


def running_count(rows: DataFrame, group: str, value: str, bucket: Column) -> DataFrame:
    """Per group and distinct ``value``: rows with that value (``n``) and rows with value <= it (``upto``).

    ``bucket`` must be a non-decreasing function of ``value``.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("n")).withColumn("_bucket", bucket)
    w = Window.partitionBy(group, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    inside = counts.withColumn("_in", F.sum("n").over(w))
    totals = counts.groupBy(group, "_bucket").agg(F.sum("n").alias("_bn"))
    wb = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_bucket", F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_off"))
    return inside.join(offsets, [group, "_bucket"]).select(
        group, value, "n", (F.col("_in") + F.col("_off")).cast("bigint").alias("upto")
    )
