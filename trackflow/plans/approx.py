"""Sketch-based estimates: distinct songs per day, popularity quantiles, top songs, repeated keys of loaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.operators.snapshots import distinct_snapshots, explode_item_fields, item_array
from trackflow.plans.tables import snapshots, staged_files
from trackflow.session import scratch_dir
from trackflow.sources.key_summaries import store_summaries, surplus_to_date

# HyperLogLog++ relative standard deviation: 1% keeps every day well within 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_songs_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per capture day: exact distinct snapshots and estimated distinct songs listed.

    Landing copies change neither measure, so no dedup shuffle is needed.
    """
    snaps = snapshots(spark, root).select("snapshot_id", F.to_date("captured_at").alias("day"), "items")
    per_day = snaps.groupBy("day").agg(F.count_distinct("snapshot_id").alias("snapshots"))
    songs = (
        explode_item_fields(snaps, {"song_id": item_array("track.id")}, keep=["day"])
        .where(F.col("song_id").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct("song_id", DISTINCT_RSD).cast("double").alias("distinct_songs_est"))
    )
    return per_day.join(songs, "day").select("day", "snapshots", "distinct_songs_est")


def approx_popularity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist: exact count of item popularity values and approximate median and p90."""
    rows = distinct_snapshots(
        snapshots(spark, root).select("snapshot_id", "playlist_id", item_array("track.popularity").alias("pops"))
    )
    values = rows.select("playlist_id", F.explode("pops").alias("popularity")).where(F.col("popularity").isNotNull())
    q = F.percentile_approx("popularity", [0.5, 0.9], QUANTILE_ACCURACY)
    return values.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q")).select(
        "playlist_id", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_top_songs(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` songs listed in the most items over distinct snapshots, with their counts.

    Counts are exact: a partial-aggregated count per song costs one shuffle of
    (song, partial count) rows, which is already within the allowed error.
    """
    rows = distinct_snapshots(snapshots(spark, root).select("snapshot_id", item_array("track.id").alias("ids")))
    counts = (
        rows.select(F.explode("ids").alias("song_id"))
        .where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("count_est"))
    )
    return counts.orderBy(F.desc("count_est"), "song_id").limit(k)


def approx_surplus_keys(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """After each day's files: rows of every warehouse table, and about how many of them repeat a key.

    Summaries of the days are kept in ``folder``, where later days can be added without reading earlier files.
    """
    folder = folder or scratch_dir(spark, "key-summaries")
    store_summaries(staged_files(spark, root), folder)
    return surplus_to_date(spark, folder)
