"""Jobs over the batch albums table: release-date parsing, counts and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.functions import cast_if_all_parse, partial_date
from trackflow.operators.profile import column_profile, value_counts
from trackflow.plans.flatten import albums_batch
from trackflow.plans.tables import snapshots


def _albums(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return albums_batch(snapshots(spark, root), columns)


def albums_per_release_date(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct albums were released on each date, partial dates completed.

    '1999' and '1999-01-01' count on the same day; unparseable dates are left out.
    """
    albums = _albums(spark, root, ["album_id", "release_date"]).select(
        partial_date("release_date").alias("release_date")
    )
    return value_counts(albums, "release_date", count_name="albums")


def release_date_counts(spark: SparkSession, root: str) -> DataFrame:
    """Albums per release-date text exactly as given, nulls left out."""
    albums = _albums(spark, root, ["album_id", "release_date"])
    return value_counts(albums.select("release_date"), "release_date", count_name="albums")


def partial_dates(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Each album's release date text and its parsed date (null, or failure if strict)."""
    return _albums(spark, root, ["album_id", "release_date"]).select(
        "album_id",
        F.col("release_date").alias("release_text"),
        partial_date("release_date", strict=strict).alias("release_date"),
    )


def cast_release_dates_if_all_parse(spark: SparkSession, root: str) -> DataFrame:
    """The release-date column converted to dates only if every value parses."""
    albums = _albums(spark, root, ["album_id", "release_date"])
    value, converted = cast_if_all_parse(albums, "release_date")
    return albums.select("album_id", value.alias("release_value"), converted.alias("converted"))


def album_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Name, type and non-null count of each album column, before and after date parsing."""
    albums = _albums(spark, root).select("album_id", "name", "release_date", "total_tracks", "url")
    parsed = albums.withColumn("release_date", partial_date("release_date"))
    return column_profile(albums, "raw").unionByName(column_profile(parsed, "parsed"))
