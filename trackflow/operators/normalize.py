"""One entry point for both transforms of snapshots into songs, albums and artists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackflow.functions import iso_timestamp, partial_date
from trackflow.operators import dedup, project

PRESETS = {
    # Per-snapshot transform: first row per key within each snapshot, every
    # credited track artist, dates parsed.
    "snapshot": {"scope": "snapshot", "artists": "track", "parse_dates": True},
    # Batch transform: earliest row per key across all snapshots, the album's
    # first artist, dates kept as text.
    "batch": {"scope": "batch", "artists": "album", "parse_dates": False},
}


def normalize(
    snapshots: DataFrame,
    preset: str = "batch",
    *,
    scope: str | None = None,
    artists: str | None = None,
    parse_dates: bool | None = None,
) -> dict[str, DataFrame]:
    """songs, albums and artists from snapshots (``snapshot_id``, ``items``).

    ``preset`` picks the defaults; ``scope`` ('snapshot' or 'batch'),
    ``artists`` ('track' or 'album') and ``parse_dates`` override them.
    Landing copies are removed on narrowed items in the 'snapshot' scope and
    do not matter in the 'batch' scope.
    """
    opts = dict(PRESETS[preset])
    for name, value in (("scope", scope), ("artists", artists), ("parse_dates", parse_dates)):
        if value is not None:
            opts[name] = value
    if opts["scope"] == "snapshot":
        songs = dedup.songs_first_per_snapshot(snapshots, distinct=True)
        albums = dedup.albums_first_per_snapshot(snapshots, distinct=True)
        if opts["artists"] == "track":
            artist_rows = dedup.artists_first_per_snapshot(snapshots, distinct=True)
        else:
            artist_rows = dedup.earliest_per_key(
                project.project_album_artists(snapshots, distinct=True), ["snapshot_id", "artist_id"], ("item_pos",)
            )
    else:
        songs = dedup.earliest_per_key(project.project_songs(snapshots), "song_id")
        albums = dedup.earliest_per_key(project.project_albums(snapshots), "album_id")
        if opts["artists"] == "album":
            artist_rows = dedup.earliest_per_key(project.project_album_artists(snapshots), "artist_id")
        else:
            artist_rows = dedup.earliest_per_key(
                project.project_track_artists(snapshots), "artist_id", ("snapshot_id", "item_pos", "artist_pos")
            )
    if opts["parse_dates"]:
        songs = songs.withColumn("song_added", iso_timestamp("song_added"))
        albums = albums.withColumn("release_date", partial_date("release_date"))
    return {"songs": songs, "albums": albums, "artists": artist_rows}


__all__ = ["PRESETS", "normalize"]
