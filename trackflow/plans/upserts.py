"""Current songs, albums and artists tables, merged from all captures into keyed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trackflow.plans.tables import snapshots
from trackflow.session import scratch_dir
from trackflow.sources.keyed import merge_into, read_current


def _merged(spark: SparkSession, root: str, entity: str) -> DataFrame:
    table = os.path.join(scratch_dir(spark, "current"), entity)
    snaps = snapshots(spark, root).select("snapshot_id", "captured_at", "items")
    merge_into(spark, table, snaps, entity)
    # A rerun over the same snapshots merges nothing new.
    merge_into(spark, table, snaps, entity)
    return read_current(spark, table, entity)


def upsert_songs(spark: SparkSession, root: str) -> DataFrame:
    """One row per song: values of its latest capture, first and last capture, captures."""
    return _merged(spark, root, "songs")


def upsert_albums(spark: SparkSession, root: str) -> DataFrame:
    """One row per album: values of its latest capture, first and last capture."""
    return _merged(spark, root, "albums")


def upsert_artists(spark: SparkSession, root: str) -> DataFrame:
    """One row per credited track artist: name and link of its latest credit, first and last capture."""
    return _merged(spark, root, "artists")
