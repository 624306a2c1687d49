"""The two transforms on golden snapshots, and item edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import AL1, AL2, album, frame, golden, item, snapshot, track
from trackflow.operators import dedup, project
from trackflow.operators.snapshots import distinct_snapshots


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_per_snapshot_transform_keeps_first_rows_per_snapshot(spark):
    snaps = golden(spark)
    songs = dedup.songs_first_per_snapshot(snaps)
    assert _rows(songs, "snapshot_id", "song_id", "popularity") == [
        ("s1.json", "TR1", 80), ("s1.json", "TR2", 55), ("s1.json", "TR3", 0), ("s1.json", "TR4", 40),
        ("s2.json", "TR1", 85), ("s2.json", "TR5", 30),
    ]
    assert songs.where(F.col("song_id") == "TR4").first().artist_id == "AR2"
    assert dedup.albums_first_per_snapshot(snaps).count() == 5
    assert _rows(dedup.artists_first_per_snapshot(snaps), "snapshot_id", "artist_id") == [
        ("s1.json", "AR1"), ("s1.json", "AR2"), ("s1.json", "AR3"), ("s1.json", "AR4"),
        ("s2.json", "AR1"), ("s2.json", "AR2"), ("s2.json", "AR5"),
    ]


def test_song_whose_album_artist_is_on_no_track_is_an_orphan(spark):
    snaps = golden(spark)
    songs = dedup.songs_first_per_snapshot(snaps)
    artists = dedup.artists_first_per_snapshot(snaps).select("snapshot_id", "artist_id")
    orphans = songs.where(F.col("artist_id").isNotNull()).join(artists, ["snapshot_id", "artist_id"], "left_anti")
    assert _rows(orphans, "song_id", "artist_id") == [("TR3", "AR9")]


def test_empty_null_and_broken_items(spark):
    no_artists = album("AL5", "Solo", "2001", 1, [])
    snaps = frame(
        spark,
        [
            snapshot("e1", []),
            snapshot("e2", None),
            snapshot(
                "e3",
                [
                    item("2024-01-01T00:00:00Z", None),
                    item("2024-01-02T00:00:00Z", None),
                    item("2024-01-03T00:00:00Z", track("T1", None, 1, 1, no_artists, ["A1"])),
                    item("2024-01-04T00:00:00Z", track("T1", "Named", 1, 1, no_artists, ["A1"])),
                ],
            ),
        ],
    )
    assert project.explode_items(snaps).where(F.col("snapshot_id") != "e3").count() == 0
    songs = dedup.songs_first_per_snapshot(snaps)
    assert _rows(songs, "song_id", "item_pos", "song_name", "artist_id") == sorted([(None, 0, None, None), ("T1", 2, None, None)], key=repr)
    assert dedup.albums_first_per_snapshot(snaps).where(F.col("album_id").isNull()).count() == 1
    assert project.project_album_artists(snaps).where(F.col("artist_id").isNull()).count() == 4
    assert _rows(dedup.artists_first_per_snapshot(snaps), "artist_id") == [("A1",)]


def test_dedup_is_idempotent_and_ignores_partitioning_and_copies(spark):
    snaps = golden(spark)
    copies = snaps.unionByName(snaps).repartition(7)
    once = dedup.songs_first_per_snapshot(distinct_snapshots(snaps))
    twice = dedup.songs_first_per_snapshot(distinct_snapshots(copies.repartition(3, "snapshot_id")))
    assert _rows(once, *once.columns) == _rows(twice, *twice.columns)
    batch = dedup.earliest_per_key(project.project_songs(copies), "song_id")
    again = dedup.earliest_per_key(batch, "song_id")
    assert _rows(batch, *batch.columns) == _rows(again, *again.columns)


def test_unused_album_fixture_is_consistent():
    assert AL1["artists"][0]["id"] == "AR1" and AL2["release_date"] == "1999"


def test_normalize_presets_reproduce_both_transforms(spark):
    from trackflow.operators.normalize import normalize

    snaps = golden(spark)
    per_snapshot = normalize(snaps, "snapshot")
    batch = normalize(snaps, "batch")
    assert [per_snapshot[t].count() for t in ("songs", "albums", "artists")] == [6, 5, 7]
    assert [batch[t].count() for t in ("songs", "albums", "artists")] == [5, 4, 4]
    dates = {r.album_id: r.release_date for r in per_snapshot["albums"].collect()}
    assert dates["AL2"] == dt.date(1999, 1, 1) and dates["AL3"] == dt.date(2005, 7, 1)
    assert {r.album_id: r.release_date for r in batch["albums"].collect()}["AL2"] == "1999"


def test_hub_rows_are_spread_over_tasks_and_keep_their_total(spark):
    """One node with 20,000 edges: its rows meet their total in many tasks, not in one."""
    from pyspark.sql import functions as F

    from trackflow.operators.graph import connected_components, with_group_value

    edges = spark.range(1, 20_001).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    joined = with_group_value(edges, "src", "dst", F.min("dst").alias("m"))
    # These rows are few: keep Spark from broadcasting them and from merging small partitions.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tasks = joined.groupBy(F.spark_partition_id().alias("task"), "m").agg(F.count("*").alias("n")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r.n for r in tasks) == 20_000 and {r.m for r in tasks} == {1}
    assert len(tasks) >= 6 and max(r.n for r in tasks) < 10_000
    nodes = spark.range(20_002).select(F.col("id").alias("node"))
    found = connected_components(nodes, edges).groupBy("component", "size").count().collect()
    assert sorted(tuple(r) for r in found) == [(0, 20_001, 20_001), (20_001, 1, 1)]
