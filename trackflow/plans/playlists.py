"""Per-snapshot and per-playlist analytics over the capture history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.operators.joins import join_dimension
from trackflow.operators.sequence import previous_in_group, running_count
from trackflow.operators.similar_sets import nearest_sets
from trackflow.operators.snapshots import (
    distinct_snapshots,
    explode_item_fields,
    item_array,
    item_count,
    landing_copies,
    length_or_zero,
)
from trackflow.plans.tables import playlists, snapshots
from trackflow.schemas import SNAPSHOT_TRACK_STATS

# Ordering work per playlist is split by capture day so no single task holds a hot playlist.
DAY_SECONDS = 86_400


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def _day_bucket(c: str) -> Column:
    return F.floor(_micros(c) / F.lit(DAY_SECONDS * 1_000_000))


def _song_set(ids: Column) -> Column:
    """Distinct non-null track ids of an items array (empty for an empty list)."""
    return F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))


def snapshot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Items, distinct songs, repeats, null tracks, duration and truncation of each snapshot.

    Everything is computed inside each snapshot row; only the small result
    rows are deduplicated by snapshot_id.
    """
    snaps = snapshots(spark, root, SNAPSHOT_TRACK_STATS)
    ids = item_array("track.id")
    non_null = F.filter(ids, lambda x: x.isNotNull())
    distinct_songs = length_or_zero(F.array_distinct(non_null)).cast("bigint")
    n = item_count()
    stats = snaps.select(
        "snapshot_id",
        "playlist_id",
        "captured_at",
        n.alias("items"),
        F.col("items").isNull().alias("items_null"),
        distinct_songs.alias("distinct_songs"),
        (length_or_zero(non_null) - distinct_songs).cast("bigint").alias("repeated"),
        length_or_zero(F.filter(item_array("track"), lambda t: t.isNull()))
        .cast("bigint")
        .alias("null_tracks"),
        F.coalesce(
            F.aggregate(item_array("track.duration_ms"), F.lit(0).cast("bigint"), lambda acc, d: acc + F.coalesce(d, F.lit(0))),
            F.lit(0),
        )
        .cast("bigint")
        .alias("duration_ms"),
        (F.col("total") > n).alias("truncated"),
    )
    return distinct_snapshots(stats)


def _snapshot_heads(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, playlist_id, captured_at, landed_at, item_count: one row per distinct snapshot."""
    return distinct_snapshots(
        snapshots(spark, root).select(
            "snapshot_id", "playlist_id", "captured_at", "landed_at", item_count().alias("item_count")
        )
    )


def snapshot_playlist_details(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot with its registered playlist's name, owner, followers and visibility."""
    heads = _snapshot_heads(spark, root).drop("landed_at")
    dims = playlists(spark, root).select("playlist_id", "name", "owner_id", "followers", "is_public")
    return join_dimension(heads, dims, "playlist_id", "left").select(
        "snapshot_id", "playlist_id", "captured_at", "item_count", "name", "owner_id", "followers", "is_public"
    )


def playlist_capture_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per registered playlist: captures, first and last capture, mean items and distinct songs."""
    heads = _snapshot_heads(spark, root)
    captures = heads.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.min("captured_at").alias("first_capture"),
        F.max("captured_at").alias("last_capture"),
        F.avg("item_count").alias("avg_items"),
    )
    listed = explode_item_fields(
        snapshots(spark, root), {"song_id": item_array("track.id")}, keep=["playlist_id"]
    ).where(F.col("song_id").isNotNull())
    songs = listed.select("playlist_id", "song_id").distinct().groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("songs")
    )
    registered = playlists(spark, root).select("playlist_id", "followers")
    return (
        registered.join(captures, "playlist_id", "left")
        .join(songs, "playlist_id", "left")
        .select(
            "playlist_id",
            "followers",
            F.coalesce("captures", F.lit(0)).cast("bigint").alias("captures"),
            "first_capture",
            "last_capture",
            "avg_items",
            F.coalesce("songs", F.lit(0)).cast("bigint").alias("songs"),
        )
    )


def late_arrivals(
    spark: SparkSession, root: str, max_delay_seconds: int = 3600, bucket_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Snapshots landed more than ``max_delay_seconds`` after capture, and how many newer
    captures of the same playlist landed before them (``overtaken``).

    A snapshot t overtakes a late snapshot s when t was captured after s and
    landed before s.  When t landed no earlier than it was captured, its
    capture falls inside s's delay window, so candidates are found with a
    range join on (playlist, capture-time bucket) over that window only.  The
    rare t that landed before its own capture are matched per playlist.
    """
    heads = _snapshot_heads(spark, root).select("snapshot_id", "playlist_id", "captured_at", "landed_at")
    bucket_us = bucket_seconds * 1_000_000
    late = heads.where(_micros("landed_at") - _micros("captured_at") > F.lit(max_delay_seconds * 1_000_000))
    windows = late.select(
        "snapshot_id",
        "playlist_id",
        _micros("captured_at").alias("s_cap"),
        _micros("landed_at").alias("s_land"),
        F.explode(
            F.sequence(F.floor(_micros("captured_at") / bucket_us), F.floor(_micros("landed_at") / bucket_us))
        ).alias("bucket"),
    )
    others = heads.select(
        F.col("snapshot_id").alias("t_id"),
        "playlist_id",
        _micros("captured_at").alias("t_cap"),
        _micros("landed_at").alias("t_land"),
    )
    ordinary = others.where(F.col("t_land") >= F.col("t_cap")).withColumn(
        "bucket", F.floor(F.col("t_cap") / bucket_us)
    )
    overtakes = (F.col("t_cap") > F.col("s_cap")) & (F.col("t_land") < F.col("s_land"))
    in_window = windows.join(ordinary, ["playlist_id", "bucket"]).where(overtakes)
    early_landers = others.where(F.col("t_land") < F.col("t_cap"))
    odd = windows.select("snapshot_id", "playlist_id", "s_cap", "s_land").distinct().join(
        early_landers, "playlist_id"
    ).where(overtakes)
    counts = (
        in_window.select("snapshot_id", "t_id")
        .unionByName(odd.select("snapshot_id", "t_id"))
        .distinct()
        .groupBy("snapshot_id")
        .agg(F.count(F.lit(1)).alias("overtaken"))
    )
    return late.join(counts, "snapshot_id", "left").select(
        "snapshot_id",
        "playlist_id",
        "captured_at",
        "landed_at",
        F.floor((_micros("landed_at") - _micros("captured_at")) / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        F.coalesce("overtaken", F.lit(0)).cast("bigint").alias("overtaken"),
    )


def _song_sets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct snapshots with non-null items: snapshot_id, playlist_id, captured_at, songs."""
    ids = item_array("track.id")
    rows = snapshots(spark, root).where(ids.isNotNull()).select(
        "snapshot_id", "playlist_id", "captured_at", _song_set(ids).alias("songs")
    )
    return distinct_snapshots(rows)


def playlist_changes(spark: SparkSession, root: str) -> DataFrame:
    """Songs added and removed between each snapshot and its playlist's previous snapshot.

    Snapshots are put in order by their ids and times alone; song lists join the pairs found.
    """
    sets = _song_sets(spark, root)
    heads = distinct_snapshots(
        snapshots(spark, root).where(item_array("track.id").isNotNull()).select("snapshot_id", "playlist_id", "captured_at")
    )
    ordered = previous_in_group(
        heads, "playlist_id", ["captured_at", "snapshot_id"], _day_bucket("captured_at"), ["snapshot_id"]
    ).where(F.col("prev_snapshot_id").isNotNull()).join(sets.select("snapshot_id", "songs"), "snapshot_id")
    prev = sets.select(F.col("snapshot_id").alias("prev_snapshot_id"), F.col("songs").alias("prev_songs"))
    paired = ordered.join(prev, "prev_snapshot_id")
    changes = paired.select(
        "playlist_id",
        "snapshot_id",
        F.col("prev_snapshot_id").alias("previous_snapshot_id"),
        F.explode(
            F.concat(
                F.transform(F.array_except("songs", "prev_songs"), lambda s: F.struct(s.alias("song_id"), F.lit("added").alias("change"))),
                F.transform(F.array_except("prev_songs", "songs"), lambda s: F.struct(s.alias("song_id"), F.lit("removed").alias("change"))),
            )
        ).alias("c"),
    )
    return changes.select("playlist_id", "snapshot_id", "previous_snapshot_id", "c.song_id", "c.change")


def playlist_membership_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist and song: first and last capture listing it, how many captures listed it,
    and how many captures of the playlist fell between (inclusive).

    Each snapshot first gets its capture rank within its playlist (captures
    before it, and up to it), computed per capture day with carried offsets;
    the per-song spans then carry those ranks, so the capture count between
    first and last sighting is a subtraction rather than a range join.
    """
    sets = _song_sets(spark, root)
    ranks = running_count(sets, "playlist_id", "captured_at", _day_bucket("captured_at"))
    listed = sets.join(ranks, ["playlist_id", "captured_at"]).select(
        "playlist_id",
        "captured_at",
        (F.col("upto") - F.col("n")).alias("before"),
        "upto",
        F.explode("songs").alias("song_id"),
    )
    spans = listed.groupBy("playlist_id", "song_id").agg(
        F.min(F.struct("captured_at", "before")).alias("first"),
        F.max(F.struct("captured_at", "upto")).alias("last"),
        F.count(F.lit(1)).alias("captures"),
    )
    return spans.select(
        "playlist_id",
        "song_id",
        F.col("first.captured_at").alias("first_seen"),
        F.col("last.captured_at").alias("last_seen"),
        "captures",
        (F.col("last.upto") - F.col("first.before")).cast("bigint").alias("playlist_captures"),
    )


def top_songs_per_playlist(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most popular songs of each playlist's latest capture that lists any song.

    Each snapshot's top-k is computed inside its row (first occurrence per
    song, then popularity descending with nulls last, song_id ascending); the
    latest per playlist is then a partial-aggregated max, so no snapshot's
    items are shuffled.
    """
    snaps = snapshots(spark, root)
    entries = F.arrays_zip(
        item_array("track.id").alias("k"),
        F.transform(item_array("track.id"), lambda _x, i: i).alias("pos"),
        item_array("track.name").alias("name"),
        item_array("track.popularity").alias("popularity"),
    )
    listed = snaps.select(
        "playlist_id", "captured_at", "snapshot_id",
        F.sort_array(F.filter(entries, lambda e: e.getField("k").isNotNull())).alias("_by_song"),
    )
    firsts = listed.select(
        "playlist_id", "captured_at", "snapshot_id",
        F.filter(
            "_by_song",
            lambda e, i: (i == 0) | (e.getField("k") != F.get(F.col("_by_song"), i - 1).getField("k")),
        ).alias("_firsts"),
    )
    ranked = firsts.select(
        "playlist_id", "captured_at", "snapshot_id",
        F.slice(
            F.sort_array(
                F.transform(
                    "_firsts",
                    lambda e: F.struct(
                        e.getField("popularity").isNull().alias("no_pop"),
                        (-e.getField("popularity")).alias("neg_pop"),
                        e.getField("k").alias("song_id"),
                        e.getField("name").alias("song_name"),
                        e.getField("popularity").alias("popularity"),
                    ),
                )
            ),
            1,
            k,
        ).alias("top"),
    )
    latest = ranked.groupBy("playlist_id").agg(
        F.max(F.when(F.size("top") > 0, F.struct("captured_at", "snapshot_id", "top"))).alias("_l")
    )
    return latest.select(
        "playlist_id", F.col("_l.snapshot_id").alias("snapshot_id"), F.posexplode("_l.top").alias("pos", "t")
    ).select(
        "playlist_id",
        "snapshot_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        "t.song_id",
        "t.song_name",
        "t.popularity",
    )


def song_popularity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per song and capture day: observations, mean, minimum and maximum popularity."""
    rows = distinct_snapshots(
        snapshots(spark, root).select(
            "snapshot_id",
            F.to_date("captured_at").alias("day"),
            F.arrays_zip(item_array("track.id").alias("song_id"), item_array("track.popularity").alias("popularity")).alias("obs"),
        )
    )
    obs = rows.select("day", F.explode("obs").alias("o")).select("day", "o.song_id", "o.popularity")
    return (
        obs.where(F.col("song_id").isNotNull() & F.col("popularity").isNotNull())
        .groupBy("song_id", "day")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.avg("popularity").alias("avg_popularity"),
            F.min("popularity").alias("min_popularity"),
            F.max("popularity").alias("max_popularity"),
        )
    )


def artist_song_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per credited track artist: distinct songs, playlists and items crediting them.

    Landing copies need no dedup: every measure is a distinct count.
    """
    rows = explode_item_fields(
        snapshots(spark, root),
        {
            "song_id": item_array("track.id"),
            "artist_ids": F.transform(item_array("track.artists"), lambda a: a.getField("id")),
        },
        keep=["snapshot_id", "playlist_id"],
    )
    credits = rows.select(
        "snapshot_id", "item_pos", "playlist_id", "song_id", F.explode(F.array_distinct("artist_ids")).alias("artist_id")
    ).where(F.col("artist_id").isNotNull())
    return credits.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct("playlist_id").alias("playlists"),
        F.count_distinct("snapshot_id", "item_pos").alias("items"),
    )


def snapshot_copies(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, playlist_id, captured_at, landed_at and how many copies landed."""
    return landing_copies(snapshots(spark, root).select("snapshot_id", "playlist_id", "captured_at", "landed_at"))


def artist_popularity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per credited track artist and capture day: items crediting them and their mean popularity.

    Over distinct snapshots; an artist credited twice on one track counts
    that item once; items without popularity count as items but not in the mean.
    """
    rows = explode_item_fields(
        snapshots(spark, root),
        {
            "artist_ids": F.transform(item_array("track.artists"), lambda a: a.getField("id")),
            "popularity": item_array("track.popularity"),
        },
        keep=["snapshot_id", "captured_at"],
        distinct=True,
    )
    credits = rows.select(
        F.to_date("captured_at").alias("day"),
        "popularity",
        F.explode(F.array_distinct(F.filter("artist_ids", lambda x: x.isNotNull()))).alias("artist_id"),
    )
    return credits.groupBy("artist_id", "day").agg(
        F.count(F.lit(1)).alias("items"), F.avg("popularity").alias("avg_popularity")
    )


def playlist_churn_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist and week (Monday start, UTC): songs added, removed and retained between the
    week's first and last capture, over distinct snapshots with non-null items.

    The first and last capture of each week are a partial-aggregated min and
    max over (captured_at, snapshot_id, song set), so no snapshot's items are
    regrouped; the set differences are computed inside the two arrays.
    """
    sets = _song_sets(spark, root).withColumn("week", F.date_trunc("week", "captured_at").cast("date"))
    ends = sets.groupBy("playlist_id", "week").agg(
        F.min(F.struct("captured_at", "snapshot_id", "songs")).alias("first"),
        F.max(F.struct("captured_at", "snapshot_id", "songs")).alias("last"),
        F.count(F.lit(1)).alias("captures"),
    )
    first, last = F.col("first.songs"), F.col("last.songs")
    return ends.select(
        "playlist_id",
        "week",
        "captures",
        F.col("first.snapshot_id").alias("first_snapshot_id"),
        F.col("last.snapshot_id").alias("last_snapshot_id"),
        F.size(F.array_except(last, first)).cast("bigint").alias("added"),
        F.size(F.array_except(first, last)).cast("bigint").alias("removed"),
        F.size(F.array_intersect(first, last)).cast("bigint").alias("retained"),
    )


def landing_delay_daily(spark: SparkSession, root: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per capture day (UTC): distinct snapshots, how many landed more than ``late_after_seconds``
    after capture, and the mean and maximum landing delay in seconds."""
    heads = _snapshot_heads(spark, root)
    delay = (_micros("landed_at") - _micros("captured_at")) / F.lit(1_000_000)
    return heads.groupBy(F.to_date("captured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(delay > F.lit(late_after_seconds)).alias("late"),
        F.avg(delay).alias("avg_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )


def artist_reach_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per credited track artist and week (Monday start, UTC): playlists and items that credit them.

    Over distinct snapshots; an artist credited twice on one item counts it once.
    """
    rows = explode_item_fields(
        snapshots(spark, root),
        {"artist_ids": F.transform(item_array("track.artists"), lambda a: a.getField("id"))},
        keep=["playlist_id", "captured_at"],
        distinct=True,
    )
    week = F.trunc(F.col("captured_at").cast("date"), "week").alias("week")
    credits = rows.select(week, "playlist_id", F.explode(F.array_distinct("artist_ids")).alias("artist_id"))
    # Counted per playlist first, so a hot artist's rows are merged before they are shuffled.
    per_playlist = credits.where(F.col("artist_id").isNotNull()).groupBy("artist_id", "week", "playlist_id").agg(F.count(F.lit(1)).alias("items"))
    return per_playlist.groupBy("artist_id", "week").agg(F.count("playlist_id").alias("playlists"), F.sum("items").alias("items"))


def latest_songs(spark: SparkSession, root: str) -> DataFrame:
    """playlist_id and the distinct songs of its latest snapshot that lists any."""
    snaps = snapshots(spark, root, SNAPSHOT_TRACK_STATS).select("playlist_id", "captured_at", "snapshot_id", _song_set(item_array("track.id")).alias("songs"))
    latest = F.max(F.struct("captured_at", "snapshot_id", "songs"))
    return snaps.where(F.size("songs") > 0).groupBy("playlist_id").agg(latest.alias("latest")).select("playlist_id", "latest.songs")


def similar_playlists(spark: SparkSession, root: str) -> DataFrame:
    """The ten playlists that share the largest part of their songs with each playlist."""
    sets = latest_songs(spark, root).select(F.col("playlist_id").alias("id"), F.col("songs").alias("members"))
    return nearest_sets(sets, 10).withColumnsRenamed({"id": "playlist_id", "other_id": "other_playlist_id"})
