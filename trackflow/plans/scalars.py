"""Jobs applying one scalar function to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackflow.functions import (
    id_from_url,
    iso_timestamp,
    json_roundtrip_equal,
    null_tokens,
    run_date,
    run_stamp,
    to_json_text,
)
from trackflow.operators import project
from trackflow.operators.snapshots import distinct_snapshots, distinct_whole_snapshots
from trackflow.plans.tables import playlists, snapshots
from trackflow.schemas import ITEMS, SNAPSHOT_ITEM_HEADS


def item_timestamps(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Each item's added_at text parsed into a UTC instant."""
    items = project.explode_items(snapshots(spark, root, SNAPSHOT_ITEM_HEADS), distinct=True)
    return items.select("snapshot_id", "item_pos", "added_at", iso_timestamp("added_at", strict).alias("added_ts"))


def playlist_url_ids(spark: SparkSession, root: str) -> DataFrame:
    """The text after the last '/' of each registered playlist link."""
    return playlists(spark, root).select("playlist_id", "playlist_url", id_from_url("playlist_url").alias("url_id"))


def items_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot's items as JSON text, and whether parsing it back loses nothing.

    Landing copies are removed first, so the serialisation and parse run once per snapshot.
    """
    rows = distinct_whole_snapshots(snapshots(spark, root).select("snapshot_id", "items"))
    with_json = rows.select("snapshot_id", "items", to_json_text("items").alias("items_json"))
    return with_json.select(
        "snapshot_id", "items_json", json_roundtrip_equal("items", "items_json", ITEMS).alias("roundtrip_equal")
    )


def capture_stamps(spark: SparkSession, root: str) -> DataFrame:
    """A file-name-safe stamp and a UTC date for each snapshot's capture time."""
    rows = snapshots(spark, root).select(
        "snapshot_id", "captured_at", run_stamp("captured_at").alias("stamp"), run_date("captured_at").alias("run_date")
    )
    return distinct_snapshots(rows)


def artist_name_null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Distinct credited (artist_id, artist_name) pairs with load-format null tokens nulled."""
    pairs = project.project_track_artists(snapshots(spark, root).select("snapshot_id", "items"))
    return (
        pairs.select("artist_id", "artist_name")
        .distinct()
        .select("artist_id", "artist_name", null_tokens("artist_name").alias("cleaned_name"))
    )
