"""Deterministic keep-first deduplication.

Two scopes, matching the two transforms of the pipeline:

* within one snapshot (the per-snapshot transform): keep the first row per
  (snapshot_id, key) in playlist order.  After :func:`distinct_snapshots` the
  rows are already hash-partitioned by snapshot_id, which satisfies the
  grouping on (snapshot_id, key), so Spark adds no second shuffle.
* across a batch of snapshots: keep the row with the smallest
  (snapshot_id, item_pos) per key.

Both are a ``min`` over a struct led by the ordering columns.  Spark
aggregates it partially on the map side, so a hot key costs one row per map
task before any shuffle.  Null keys are ordinary key values and keep one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.operators import project


def earliest_per_key(
    rows: DataFrame,
    key: str | list[str],
    order: tuple[str, ...] = ("snapshot_id", "item_pos"),
    columns: list[str] | None = None,
) -> DataFrame:
    """Per ``key``, the whole row with the smallest ``order`` tuple.

    ``order`` must be unique within a key for the choice to be deterministic.
    Output: the key columns, the order columns, then the remaining columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = tuple(c for c in order if c not in keys)
    rest = [c for c in (columns or rows.columns) if c not in keys and c not in order]
    first = F.min(F.struct(*order, *rest)).alias("_first")
    return rows.groupBy(*keys).agg(first).select(*keys, *[f"_first.{c}" for c in (*order, *rest)])


def latest_per_key(
    rows: DataFrame,
    key: str,
    newest: tuple[Column, ...],
    columns: list[str],
    extra_aggs: list[Column] | None = None,
) -> DataFrame:
    """Per ``key``, ``columns`` taken whole from the row with the greatest ``newest`` tuple."""
    packed = F.max(
        F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(newest)], *[F.col(c) for c in columns])
    ).alias("_latest")
    out = rows.groupBy(key).agg(packed, *(extra_aggs or []))
    extra = [c for c in out.columns if c not in (key, "_latest")]
    return out.select(key, *[f"_latest.{c}" for c in columns], *extra)


SONG_OUTPUT = ["snapshot_id", "item_pos", "song_id", "song_name", "duration_ms", "url", "popularity",
               "song_added", "album_id", "artist_id"]
ALBUM_OUTPUT = ["snapshot_id", "item_pos", "album_id", "name", "release_date", "total_tracks", "url"]
ARTIST_OUTPUT = ["snapshot_id", "item_pos", "artist_pos", "artist_id", "artist_name", "external_url"]


def songs_first_per_snapshot(snapshots: DataFrame, distinct: bool = False) -> DataFrame:
    """Per snapshot, the first song row of each song_id (null ids form one key).

    ``distinct`` removes landing copies first (on the narrowed items).
    """
    rows = project.project_songs(snapshots, distinct=distinct)
    return earliest_per_key(rows, ["snapshot_id", "song_id"], ("item_pos",)).select(*SONG_OUTPUT)


def albums_first_per_snapshot(snapshots: DataFrame, distinct: bool = False) -> DataFrame:
    """Per snapshot, the first album row of each album_id."""
    rows = project.project_albums(snapshots, distinct=distinct)
    return earliest_per_key(rows, ["snapshot_id", "album_id"], ("item_pos",)).select(*ALBUM_OUTPUT)


def artists_first_per_snapshot(snapshots: DataFrame, distinct: bool = False) -> DataFrame:
    """Per snapshot, the first credited track artist of each artist_id.

    "First" is the smallest (item_pos, artist_pos).  Album artists credited on
    no track of the snapshot do not appear.
    """
    rows = project.project_track_artists(snapshots, distinct=distinct)
    return earliest_per_key(rows, ["snapshot_id", "artist_id"], ("item_pos", "artist_pos")).select(
        *ARTIST_OUTPUT
    )
