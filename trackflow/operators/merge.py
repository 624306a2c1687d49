"""Keyed "current state" tables kept by merging snapshots in capture order.

A merge reduces each batch to one summary row per key (latest values, first
and last capture, capture count) and combines it with the current table using
the same associative reduction, so the order and grouping of batches, late
snapshots included, never change the result.  ``latest`` is a ``max`` over a
struct led by (captured_at, snapshot_id, -position), which Spark aggregates
partially before shuffling.  Only ``captures`` is a sum; callers keep merges
idempotent by merging each snapshot once (see :func:`unmerged`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.operators import project

SONG_VALUES = ["song_name", "duration_ms", "url", "popularity", "song_added", "album_id", "artist_id"]
ALBUM_VALUES = ["name", "release_date", "total_tracks", "url"]
ARTIST_VALUES = ["artist_name", "external_url"]


def _summary(rows: DataFrame, key: str, order: list[Column], values: list[str], with_captures: bool) -> DataFrame:
    aggs = [
        F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *values)).alias("latest"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
    ]
    rows = rows.where(F.col(key).isNotNull())
    summary = rows.groupBy(key).agg(*aggs)
    if not with_captures:
        return summary
    # Counted apart: beside a distinct count, the values of every row would be shuffled.
    captures = rows.select(key, "snapshot_id").distinct().groupBy(key).agg(F.count("snapshot_id").alias("captures"))
    return summary.join(captures, key)


ENTITIES = {
    # entity: (key, value columns, projection, extra ordering columns, whether captures are counted)
    "songs": ("song_id", SONG_VALUES, project.project_songs, [], True),
    "albums": ("album_id", ALBUM_VALUES, project.project_albums, [], False),
    "artists": ("artist_id", ARTIST_VALUES, project.project_track_artists, ["artist_pos"], False),
}


def entity_rows(snapshots: DataFrame, entity: str) -> DataFrame:
    """Projected rows of ``entity`` with snapshot_id and captured_at, non-null keys only."""
    key, _values, projection, _extra, _captures = ENTITIES[entity]
    rows = projection(snapshots, keep=["snapshot_id", "captured_at"])
    return rows.where(F.col(key).isNotNull())


def summarize_rows(rows: DataFrame, entity: str) -> DataFrame:
    """One summary row per key of already projected ``rows``."""
    key, values, _projection, extra, captures = ENTITIES[entity]
    order = [F.col("captured_at"), F.col("snapshot_id"), -F.col("item_pos"), *[-F.col(c) for c in extra]]
    return _summary(rows, key, order, values, with_captures=captures)


def song_summary(snapshots: DataFrame) -> DataFrame:
    """Per song_id: latest values, first/last capture and captures over ``snapshots``."""
    return summarize_rows(entity_rows(snapshots, "songs"), "songs")


def album_summary(snapshots: DataFrame) -> DataFrame:
    return summarize_rows(entity_rows(snapshots, "albums"), "albums")


def artist_summary(snapshots: DataFrame) -> DataFrame:
    return summarize_rows(entity_rows(snapshots, "artists"), "artists")


def combine(current: DataFrame | None, delta: DataFrame, key: str) -> DataFrame:
    """Merge two summaries of the same key (the associative step)."""
    if current is None:
        return delta
    both = current.unionByName(delta)
    aggs = [F.max("latest").alias("latest"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    if "captures" in delta.columns:
        aggs.append(F.sum("captures").cast("bigint").alias("captures"))
    return both.groupBy(key).agg(*aggs)


def current_view(summary: DataFrame, key: str, values: list[str]) -> DataFrame:
    """The table users read: key, latest values, first_seen, last_seen (and captures)."""
    extra = ["captures"] if "captures" in summary.columns else []
    return summary.select(key, *[F.col(f"latest.{v}").alias(v) for v in values], "first_seen", "last_seen", *extra)


def unmerged(snapshots: DataFrame, merged_ids: DataFrame) -> DataFrame:
    """Snapshots whose id is not yet in ``merged_ids`` (one column, snapshot_id)."""
    return snapshots.join(merged_ids, "snapshot_id", "left_anti")
