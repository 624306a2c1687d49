"""Whole snapshots are large: jobs shuffle those that landed more than once, and narrow rows of the others."""

import re

from tests.builders import golden
from trackflow.operators import merge
from trackflow.operators.snapshots import distinct_whole_snapshots, split_copies
from trackflow.plans.scalars import items_json_roundtrip
from trackflow.plans.writes import dedup_landed_snapshots
from trackflow.sources.keyed import merge_into, read_current


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _copied(spark):
    """s1 three times, s2 once."""
    snaps = golden(spark)
    first = snaps.where("snapshot_id = 's1.json'")
    return snaps.unionByName(first).unionByName(first)


def test_only_repeated_snapshots_are_shuffled(spark):
    once, repeated = split_copies(_copied(spark))
    assert [r.snapshot_id for r in once.collect()] == ["s2.json"]
    assert [r.snapshot_id for r in repeated.collect()] == ["s1.json"] * 3
    assert "hashpartitioning" not in _plan(once)
    assert sorted(r.snapshot_id for r in distinct_whole_snapshots(_copied(spark)).collect()) == ["s1.json", "s2.json"]


def test_one_copy_of_each_snapshot_is_written(spark, tmp_path):
    _copied(spark).write.parquet(str(tmp_path / "playlist_snapshots.parquet"))
    copies = dedup_landed_snapshots(spark, str(tmp_path)).collect()
    assert sorted((r.snapshot_id, r.copies) for r in copies) == [("s1.json", 3), ("s2.json", 1)]


def test_snapshots_that_landed_once_are_serialised_where_they_are(spark, tmp_path):
    _copied(spark).write.parquet(str(tmp_path / "playlist_snapshots.parquet"))
    texts = items_json_roundtrip(spark, str(tmp_path))
    assert "Union" in _plan(texts)
    assert sorted((r.snapshot_id, r.roundtrip_equal) for r in texts.collect()) == [("s1.json", True), ("s2.json", True)]


def test_song_values_are_not_shuffled_for_every_capture(spark, tmp_path):
    by_capture = re.findall(r"keys=\[song_id#\d+, snapshot_id#\d+\], functions=\[([^\]]*)", _plan(merge.song_summary(golden(spark))))
    assert by_capture and not any(by_capture)
    for _ in range(2):
        merge_into(spark, str(tmp_path / "songs"), _copied(spark), "songs")
    songs = {r.song_id: (r.popularity, r.captures) for r in read_current(spark, str(tmp_path / "songs"), "songs").collect()}
    assert songs == {"TR1": (85, 2), "TR2": (55, 1), "TR3": (0, 1), "TR4": (40, 1), "TR5": (30, 1)}
