"""Snapshot-level operators: landing copies, item explosion.

A snapshot row carries all of its playlist items in one nested array, so any
work that stays inside one snapshot (positions, per-snapshot dedup, set
differences, top-k) is done on the array itself with higher-order functions
and needs no shuffle.  Only cross-snapshot work shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.operators.joins import BROADCAST_LIMIT_BYTES, estimated_bytes
from trackflow.session import checkpoint_root


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot_id.

    Rows sharing a snapshot_id are identical landing copies, so any copy may
    be kept.  Spark plans this as a partial aggregate before the shuffle: a
    snapshot landed many times costs one row per map task, not one per copy.
    Select only the columns a job needs before calling this, so the shuffle
    moves pruned rows.
    """
    return snapshots.dropDuplicates(["snapshot_id"])


def split_copies(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose snapshot_id landed once, and all rows of the other ids.

    Whole snapshots are large and few of them land twice.  The repeated ids are found from the id
    column alone and broadcast, so that only their rows have to be shuffled by what follows.  Where
    too many ids repeat for that, every row is in the second part.
    """
    checkpoint_root(snapshots.sparkSession)
    repeated = snapshots.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    repeated = repeated.select(F.col("snapshot_id").alias("_repeated")).checkpoint()
    if estimated_bytes(repeated, repeated.count()) > BROADCAST_LIMIT_BYTES:
        return snapshots.where(F.lit(False)), snapshots
    same = F.col("snapshot_id").eqNullSafe(F.col("_repeated"))
    return snapshots.join(F.broadcast(repeated), same, "left_anti"), snapshots.join(F.broadcast(repeated), same, "left_semi")


def distinct_whole_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot_id, as :func:`distinct_snapshots` gives, for rows too large to shuffle them all."""
    once, repeated = split_copies(snapshots)
    return once.unionByName(distinct_snapshots(repeated))


def landing_copies(snapshots: DataFrame) -> DataFrame:
    """snapshot_id, playlist_id, captured_at, landed_at and the number of copies landed."""
    return snapshots.groupBy("snapshot_id").agg(
        F.first("playlist_id").alias("playlist_id"),
        F.first("captured_at").alias("captured_at"),
        F.first("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def item_array(path: str = "") -> Column:
    """An array aligned with ``items`` holding one nested field of every item.

    ``items.track.id`` style extraction lets the Parquet reader prune every
    other nested column.
    """
    return F.col(f"items.{path}") if path else F.col("items")


def length_or_null(arr: Column) -> Column:
    """Number of elements, null for a null array, whatever the session's legacy size setting."""
    return F.when(arr.isNotNull(), F.size(arr))


def length_or_zero(arr: Column) -> Column:
    """Number of elements, 0 for a null array."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def item_count(items: Column | None = None) -> Column:
    """Number of items; 0 when the list is null or empty."""
    items = F.col("items") if items is None else items
    return F.when(items.isNull(), F.lit(0)).otherwise(F.size(items)).cast("bigint")


def explode_item_fields(
    snapshots: DataFrame,
    fields: dict[str, Column],
    keep: list[str] | None = None,
    distinct: bool = False,
) -> DataFrame:
    """One row per item: ``keep`` columns, 0-based ``item_pos`` and ``fields``.

    Each field is an array aligned with ``items`` (see :func:`item_array`).
    Snapshots whose items are null or empty give no rows.  With ``distinct``,
    landing copies are removed after the items are narrowed to ``fields``, so
    the dedup shuffle and the scan carry only those fields.
    """
    keep = ["snapshot_id"] if keep is None else keep
    zipped = snapshots.select(
        *dict.fromkeys(["snapshot_id", *keep]) if distinct else keep,
        F.arrays_zip(*[arr.alias(name) for name, arr in fields.items()]).alias("_items"),
    )
    if distinct:
        zipped = distinct_snapshots(zipped)
    # The outer form plus a null filter keeps the optimizer from inferring a
    # size(...) > 0 filter that would build every zipped array a second time.
    return (
        zipped.select(*keep, F.posexplode_outer("_items").alias("item_pos", "_item"))
        .where(F.col("item_pos").isNotNull())
        .select(*keep, "item_pos", *[F.col("_item").getField(name).alias(name) for name in fields])
    )
