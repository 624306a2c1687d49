"""Flatten playlist items into song, album and artist rows.

Every value is null when any step of its path is null, and the first artist
of an empty list is null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.functions import first_field
from trackflow.operators.snapshots import explode_item_fields, item_array


def explode_items(snapshots: DataFrame, distinct: bool = False) -> DataFrame:
    """snapshot_id, item_pos, added_at, track_is_null, song_id: one row per item."""
    return explode_item_fields(
        snapshots,
        {
            "added_at": item_array("added_at"),
            "track_is_null": F.transform(item_array("track"), lambda t: t.isNull()),
            "song_id": item_array("track.id"),
        },
        distinct=distinct,
    )


SONG_FIELDS = {
    "song_id": "track.id",
    "song_name": "track.name",
    "duration_ms": "track.duration_ms",
    "url": "track.external_urls.web",
    "popularity": "track.popularity",
    "song_added": "added_at",
    "album_id": "track.album.id",
}


def project_songs(
    snapshots: DataFrame, keep: list[str] | None = None, distinct: bool = False, columns: list[str] | None = None
) -> DataFrame:
    """The eight song columns per item (or only ``columns``); the artist is the album's first artist."""
    keep = ["snapshot_id"] if keep is None else keep
    wanted = [c for c in [*SONG_FIELDS, "artist_id"] if columns is None or c in columns]
    fields = {name: item_array(path) for name, path in SONG_FIELDS.items() if name in wanted}
    if "artist_id" in wanted:
        fields["album_artists"] = item_array("track.album.artists")
    rows = explode_item_fields(snapshots, fields, keep, distinct)
    artist = [first_field("album_artists", "id").alias("artist_id")] if "artist_id" in wanted else []
    return rows.select(*keep, "item_pos", *[c for c in SONG_FIELDS if c in wanted], *artist)


ALBUM_FIELDS = {
    "album_id": "track.album.id",
    "name": "track.album.name",
    "release_date": "track.album.release_date",
    "total_tracks": "track.album.total_tracks",
    "url": "track.album.external_urls.web",
}


def project_albums(
    snapshots: DataFrame, keep: list[str] | None = None, distinct: bool = False, columns: list[str] | None = None
) -> DataFrame:
    """The five album columns per item (or only ``columns``); release_date stays text."""
    keep = ["snapshot_id"] if keep is None else keep
    wanted = {n: p for n, p in ALBUM_FIELDS.items() if columns is None or n in columns}
    return explode_item_fields(snapshots, {n: item_array(p) for n, p in wanted.items()}, keep, distinct)


def project_album_artists(snapshots: DataFrame, keep: list[str] | None = None, distinct: bool = False) -> DataFrame:
    """One artist row per item: the first artist of the item's album."""
    keep = ["snapshot_id"] if keep is None else keep
    rows = explode_item_fields(snapshots, {"album_artists": item_array("track.album.artists")}, keep, distinct)
    first = F.get(F.col("album_artists"), 0)
    return rows.select(
        *keep,
        "item_pos",
        first.getField("id").alias("artist_id"),
        first.getField("name").alias("artist_name"),
        first.getField("href").alias("external_url"),
    )


def project_track_artists(snapshots: DataFrame, keep: list[str] | None = None, distinct: bool = False) -> DataFrame:
    """One row per artist credited on each item's track, with its 0-based artist_pos."""
    keep = ["snapshot_id"] if keep is None else keep
    rows = explode_item_fields(snapshots, {"artists": item_array("track.artists")}, keep, distinct)
    return rows.select(
        *keep, "item_pos", F.posexplode("artists").alias("artist_pos", "artist")
    ).select(
        *keep,
        "item_pos",
        "artist_pos",
        F.col("artist.id").alias("artist_id"),
        F.col("artist.name").alias("artist_name"),
        F.col("artist.href").alias("external_url"),
    )
