"""Jobs that flatten snapshots into item, song, album and artist rows, and dedupe them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import first_field, partial_date
from trackflow.operators import dedup, project
from trackflow.operators.profile import table_counts
from trackflow.operators.snapshots import distinct_snapshots, explode_item_fields, item_array, length_or_null
from trackflow.plans.tables import snapshots
from trackflow.schemas import SNAPSHOT_ITEM_HEADS


def explode_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per playlist item of every distinct snapshot, with its 0-based position."""
    return project.explode_items(snapshots(spark, root, SNAPSHOT_ITEM_HEADS), distinct=True)


def project_songs(spark: SparkSession, root: str) -> DataFrame:
    """Items flattened to the eight song columns; the artist is the album's first artist."""
    return project.project_songs(snapshots(spark, root), distinct=True)


def project_albums(spark: SparkSession, root: str) -> DataFrame:
    """Items flattened to the five album columns."""
    return project.project_albums(snapshots(spark, root), distinct=True)


def project_track_artists(spark: SparkSession, root: str) -> DataFrame:
    """One row per artist credited on each item's track."""
    return project.project_track_artists(snapshots(spark, root), distinct=True)


def project_album_artists(spark: SparkSession, root: str) -> DataFrame:
    """One row per item for the first artist of its album."""
    return project.project_album_artists(snapshots(spark, root), distinct=True)


def nested_field_values(spark: SparkSession, root: str) -> DataFrame:
    """Song link, album link and album name of each item; null where a level is missing."""
    rows = explode_item_fields(
        snapshots(spark, root),
        {
            "song_url": item_array("track.external_urls.web"),
            "album_url": item_array("track.album.external_urls.web"),
            "album_name": item_array("track.album.name"),
        },
        distinct=True,
    )
    return rows.select("snapshot_id", "item_pos", "song_url", "album_url", "album_name")


def array_first_values(spark: SparkSession, root: str) -> DataFrame:
    """First track artist and first album artist of each item, and the track's artist count."""
    rows = explode_item_fields(
        snapshots(spark, root),
        {"artists": item_array("track.artists"), "album_artists": item_array("track.album.artists")},
        distinct=True,
    )
    return rows.select(
        "snapshot_id",
        "item_pos",
        first_field("artists", "id").alias("first_track_artist_id"),
        first_field("album_artists", "id").alias("first_album_artist_id"),
        length_or_null(F.col("artists")).alias("artist_count"),
    )


def songs_first_per_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Within each snapshot, the first song row per song_id."""
    return dedup.songs_first_per_snapshot(snapshots(spark, root), distinct=True)


def albums_first_per_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Within each snapshot, the first album row per album_id."""
    return dedup.albums_first_per_snapshot(snapshots(spark, root), distinct=True)


def artists_first_per_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Within each snapshot, the first credited track artist per artist_id."""
    return dedup.artists_first_per_snapshot(snapshots(spark, root), distinct=True)


# Batch dedup: copies of a snapshot give identical candidate rows, so the
# snapshots need no dedup shuffle before the per-key minimum.


def songs_batch(snaps: DataFrame) -> DataFrame:
    return dedup.earliest_per_key(project.project_songs(snaps), "song_id")


def albums_batch(snaps: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Batch albums; ``columns`` narrows the album fields carried through the dedup."""
    return dedup.earliest_per_key(project.project_albums(snaps, columns=columns), "album_id")


def artists_batch(snaps: DataFrame) -> DataFrame:
    return dedup.earliest_per_key(project.project_album_artists(snaps), "artist_id")


def songs_dedup_batch(spark: SparkSession, root: str) -> DataFrame:
    """Across all snapshots, the earliest captured song row per song_id."""
    return songs_batch(snapshots(spark, root))


def albums_dedup_batch(spark: SparkSession, root: str) -> DataFrame:
    """Across all snapshots, the earliest captured album row per album_id."""
    return albums_batch(snapshots(spark, root))


def artists_dedup_batch(spark: SparkSession, root: str) -> DataFrame:
    """Across all snapshots, the earliest first-album-artist row per artist_id."""
    return artists_batch(snapshots(spark, root))


def snapshot_key_pairs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Distinct (snapshot_id, key) pairs of each per-snapshot output.

    The per-snapshot transform keeps exactly one row per such pair, so its row
    counts and key sets need only these narrow pairs, not the kept rows.
    """
    snaps = snapshots(spark, root)
    pairs = {
        "songs": explode_item_fields(snaps, {"song_id": item_array("track.id")}, distinct=True),
        "albums": explode_item_fields(snaps, {"album_id": item_array("track.album.id")}, distinct=True),
        "artists": project.project_track_artists(snaps, distinct=True),
    }
    keys = {"songs": "song_id", "albums": "album_id", "artists": "artist_id"}
    return {name: df.select("snapshot_id", keys[name]).distinct() for name, df in pairs.items()}


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows each entity accumulates when every snapshot's deduplicated output is appended."""
    return table_counts(snapshot_key_pairs(spark, root))


def _song_references(spark: SparkSession, root: str) -> DataFrame:
    """The per-snapshot song rows, narrowed to their keys and references before any shuffle."""
    rows = project.project_songs(snapshots(spark, root), distinct=True, columns=["song_id", "album_id", "artist_id"])
    return dedup.earliest_per_key(rows, ["snapshot_id", "song_id"], ("item_pos",))


def orphan_song_artists(spark: SparkSession, root: str) -> DataFrame:
    """Per-snapshot song rows whose artist has no row in that snapshot's artists output."""
    songs = _song_references(spark, root).where(F.col("artist_id").isNotNull())
    artists = snapshot_key_pairs(spark, root)["artists"]
    return songs.join(artists, ["snapshot_id", "artist_id"], "left_anti").select(
        "snapshot_id", "song_id", "artist_id"
    )


def _missing(songs: DataFrame, refs: DataFrame, keys: list[str]) -> DataFrame:
    """Song rows whose non-null reference has no row in ``refs``.

    Songs are first counted per reference value (a partial aggregate), so a
    hot album or artist never lands whole in one join task.
    """
    ref = keys[-1]
    per_ref = songs.where(F.col(ref).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_ref.join(refs.select(*keys).distinct(), keys, "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("missing")
    )


def referential_check(spark: SparkSession, root: str) -> DataFrame:
    """Song references with no album or artist row, for the batch and per-snapshot transforms.

    Only the referencing columns of the kept song rows and the key sets of
    albums and artists are computed, which is all the check reads.
    """
    all_snaps = snapshots(spark, root)
    songs_b = dedup.earliest_per_key(
        project.project_songs(all_snaps, columns=["song_id", "album_id", "artist_id"]), "song_id"
    )
    album_keys_b = project.project_albums(all_snaps, columns=["album_id"]).select("album_id")
    artist_keys_b = project.project_album_artists(all_snaps).select("artist_id")
    songs_s = _song_references(spark, root)
    keys_s = snapshot_key_pairs(spark, root)
    parts = [
        ("batch", "album_id", _missing(songs_b, album_keys_b, ["album_id"])),
        ("batch", "artist_id", _missing(songs_b, artist_keys_b, ["artist_id"])),
        ("snapshot", "album_id", _missing(songs_s, keys_s["albums"], ["snapshot_id", "album_id"])),
        ("snapshot", "artist_id", _missing(songs_s, keys_s["artists"], ["snapshot_id", "artist_id"])),
    ]
    out = None
    for transform, reference, df in parts:
        df = df.select(F.lit(transform).alias("transform"), F.lit(reference).alias("reference"), "missing")
        out = df if out is None else out.unionByName(df)
    return out


def preview_head(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` song rows in playlist order (smallest snapshot_id, item_pos).

    Only the ``n`` smallest non-empty snapshot ids can hold them, so those ids
    are chosen first (a top-n over one column), and only their rows are
    deduplicated and flattened.
    """
    snaps = snapshots(spark, root).select("snapshot_id", "items")
    first_ids = (
        snaps.where(F.size("items") > 0).select("snapshot_id").distinct().orderBy("snapshot_id").limit(n)
    )
    chosen = distinct_snapshots(snaps.join(F.broadcast(first_ids), "snapshot_id", "left_semi"))
    return (
        project.project_songs(chosen)
        .select("snapshot_id", "item_pos", "song_id", "song_name")
        .orderBy("snapshot_id", "item_pos")
        .limit(n)
    )


def song_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Each song of the batch transform with its album's and artist's names as those tables hold them.

    Songs without a known album or artist stay, with nulls there.
    """
    albums = albums_dedup_batch(spark, root).where(F.col("album_id").isNotNull()).select(
        "album_id", F.col("name").alias("album_name"), partial_date("release_date").alias("release_date"), "total_tracks"
    )
    artists = artists_dedup_batch(spark, root).where(F.col("artist_id").isNotNull()).select("artist_id", "artist_name")
    songs = songs_dedup_batch(spark, root).join(albums, "album_id", "left").join(artists, "artist_id", "left")
    return songs.select(
        "song_id", "song_name", "duration_ms", "popularity", "album_id", "album_name", "release_date", "total_tracks", "artist_id", "artist_name"
    )
