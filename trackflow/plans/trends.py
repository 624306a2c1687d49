"""How songs spread over playlists, and how popular they are going to be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.operators import seasonal
from trackflow.operators.snapshots import explode_item_fields, item_array
from trackflow.plans.playlists import song_popularity_daily
from trackflow.plans.tables import snapshots
from trackflow.session import checkpoint_root


def trending_songs_monthly(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` songs that gained the most playlists in each month, with the playlists that hold them.

    A playlist's songs at the end of a month are those of its last capture until then.  It counts from
    the month after its first capture on.  Only changes between a playlist's months are shuffled;
    how many playlists hold a song is the running sum of its changes.
    """
    snaps = snapshots(spark, root)
    songs = F.array_distinct(F.filter(item_array("track.id"), lambda x: x.isNotNull()))
    sets = snaps.where(F.col("items").isNotNull()).select(
        "playlist_id", F.trunc("captured_at", "month").alias("month"), F.struct("captured_at", "snapshot_id", songs.alias("songs")).alias("capture")
    )
    ends = sets.groupBy("playlist_id", "month").agg(F.max("capture").alias("last")).select("playlist_id", "month", "last.songs")
    ends = ends.withColumn("before", F.lag("songs").over(Window.partitionBy("playlist_id").orderBy("month")))

    def marked(ids, change: int):
        return F.transform(ids, lambda song: F.struct(song.alias("song_id"), F.lit(change).alias("change")))

    first = F.col("before").isNull()
    gone = F.when(first, F.array().cast("array<string>")).otherwise(F.array_except("before", "songs"))
    come = F.when(first, F.col("songs")).otherwise(F.array_except("songs", "before"))
    changes = ends.select("month", first.alias("first"), F.explode(F.concat(marked(come, 1), marked(gone, -1))).alias("c")).select("month", "first", "c.*")
    monthly = changes.groupBy("song_id", "month").agg(
        F.sum("change").alias("change"), F.count_if("first").alias("new"), F.sum(F.when(~F.col("first"), F.col("change")).otherwise(0)).alias("gain")
    )
    held = F.sum("change").over(Window.partitionBy("song_id").orderBy("month"))
    gains = monthly.withColumn("playlists", held - F.col("new")).where("gain > 0")
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("gain"), F.desc("playlists"), "song_id"))
    checkpoint_root(spark)
    chart = gains.withColumn("rank", rank).where(F.col("rank") <= top).select("month", "rank", "song_id", "gain", "playlists").checkpoint()

    # At most ``top`` songs a month are looked up, so they can be sent to every task.
    names = explode_item_fields(snaps, {"song_id": item_array("track.id"), "song_name": item_array("track.name")}, ["captured_at", "snapshot_id"])
    names = names.join(F.broadcast(chart.select("song_id").distinct()), "song_id", "left_semi")
    latest = F.max_by("song_name", F.struct("captured_at", "snapshot_id", -F.col("item_pos")))
    chart = chart.join(names.groupBy("song_id").agg(latest.alias("song_name")), "song_id")
    return chart.select("month", "rank", "song_id", "song_name", "gain", "playlists")


def popularity_forecast(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Each song's mean popularity in the last ``days`` days, as forecast from earlier days and as it was.

    The forecast is the song's own level and wave (see :mod:`trackflow.operators.seasonal`), from 0 to
    100.  ``actual`` is null for songs not seen in those days; songs without earlier days are left out.
    """
    checkpoint_root(spark)
    daily = song_popularity_daily(spark, root).select("song_id", "day", "observations", "avg_popularity").checkpoint()
    (last,) = daily.agg(F.max("day")).first()
    # 0 on the last day of history, negative in the days to forecast.
    daily = daily.withColumn("age", F.datediff(F.lit(last), "day") - days)
    earlier = F.col("age") >= 0
    cycle = seasonal.common_cycle(daily.where(earlier), "song_id", "age", "avg_popularity")
    seen = F.when(~earlier, F.round(F.col("avg_popularity") * F.col("observations")).cast("long"))
    songs = daily.groupBy("song_id").agg(
        *seasonal.wave_sums(F.col("age"), F.when(earlier, F.col("avg_popularity")), F.lit(cycle)),
        F.min_by("avg_popularity", F.when(earlier, F.col("age"))).alias("last_popularity"),
        (F.sum(seen) / F.sum(F.when(~earlier, F.col("observations")))).alias("actual"),
    )
    ahead = F.greatest(F.lit(0.0), F.least(F.lit(100.0), seasonal.mean_ahead(cycle, days)))
    return seasonal.fitted(songs.where("n > 0")).select("song_id", "last_popularity", ahead.alias("predicted"), "actual")
