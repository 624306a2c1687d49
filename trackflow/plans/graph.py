"""Artist co-credit components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.operators.graph import connected_components
from trackflow.operators.project import project_album_artists
from trackflow.operators.snapshots import explode_item_fields, item_array
from trackflow.plans.tables import snapshots


def artist_collab_components(spark: SparkSession, root: str) -> DataFrame:
    """Each credited artist with the smallest artist_id of its co-credit component and its size.

    Artists credited together on one track are linked.  A track with k
    artists adds k - 1 edges (each to the track's smallest artist id), which
    connects them all without emitting every pair.
    """
    snaps = snapshots(spark, root).select("snapshot_id", "items")
    credits = explode_item_fields(
        snaps, {"ids": F.transform(item_array("track.artists"), lambda a: a.getField("id"))}
    ).select(F.array_distinct(F.filter("ids", lambda x: x.isNotNull())).alias("ids"))
    edges = credits.where(F.size("ids") > 1).select(
        F.array_min("ids").alias("src"), F.explode("ids").alias("dst")
    )
    track_nodes = credits.select(F.explode("ids").alias("node"))
    album_nodes = project_album_artists(snaps).select(F.col("artist_id").alias("node")).where(
        F.col("node").isNotNull()
    )
    components = connected_components(track_nodes.unionByName(album_nodes), edges)
    return components.select(
        F.col("node").alias("artist_id"), "component", F.col("size").cast("bigint").alias("size")
    )
