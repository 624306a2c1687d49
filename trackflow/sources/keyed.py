"""Keyed current-state tables on plain Parquet, merged batch by batch.

A table folder holds versions ``v=<n>/``, each with ``state/`` (one summary
row per key, see :mod:`trackflow.operators.merge`) and ``merged/`` (the
snapshot ids merged by that version), committed by a final ``commit/``
marker written last.  A merge reads the newest committed version, drops
snapshots already merged by any committed version, and writes the next
version.  A crash before the marker leaves an uncommitted folder that the
next attempt overwrites, so reruns and replays never count a snapshot twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.operators import merge
from trackflow.operators.joins import join_dimension

KEYS = {
    "songs": ("song_id", merge.SONG_VALUES),
    "albums": ("album_id", merge.ALBUM_VALUES),
    "artists": ("artist_id", merge.ARTIST_VALUES),
}


def _fs(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    hpath, fs = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{name}/commit/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def current_state(spark: SparkSession, table_dir: str) -> DataFrame | None:
    versions = committed_versions(spark, table_dir)
    return spark.read.parquet(os.path.join(table_dir, f"v={versions[-1]}", "state")) if versions else None


def merged_ids(spark: SparkSession, table_dir: str) -> DataFrame | None:
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    paths = [os.path.join(table_dir, f"v={v}", "merged") for v in versions]
    return spark.read.schema("snapshot_id string").parquet(*paths)


def merge_into(spark: SparkSession, table_dir: str, snapshots: DataFrame, entity: str) -> int:
    """Merge ``snapshots`` (snapshot_id, captured_at, items) into the entity table; returns the version."""
    key, _values = KEYS[entity]
    # Whole items are never shuffled: rows hold only the entity's fields, and copies don't change a summary.
    rows, ids = merge.entity_rows(snapshots.select("snapshot_id", "captured_at", "items"), entity), snapshots.select("snapshot_id").distinct()
    seen = merged_ids(spark, table_dir)
    if seen is not None:
        rows, ids = join_dimension(rows, seen, "snapshot_id", "left_anti"), merge.unmerged(ids, seen)
    versions = committed_versions(spark, table_dir)
    version = versions[-1] + 1 if versions else 0
    target = os.path.join(table_dir, f"v={version}")
    state = merge.combine(current_state(spark, table_dir), merge.summarize_rows(rows, entity), key)
    state.write.mode("overwrite").parquet(os.path.join(target, "state"))
    ids.write.mode("overwrite").parquet(os.path.join(target, "merged"))
    spark.range(0).write.mode("overwrite").parquet(os.path.join(target, "commit"))
    return version


def read_current(spark: SparkSession, table_dir: str, entity: str) -> DataFrame:
    """The users' view of the newest committed version."""
    key, values = KEYS[entity]
    state = current_state(spark, table_dir)
    if state is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    view = merge.current_view(state, key, values)
    return view.withColumn("captures", F.col("captures").cast("bigint")) if "captures" in view.columns else view
