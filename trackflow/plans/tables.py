"""Readers for the landed tables that every job starts from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trackflow.schemas import PLAYLIST, SNAPSHOT, STORED_FILE
from trackflow.session import use_utc


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def snapshots(spark: SparkSession, root: str, schema: T.StructType = SNAPSHOT) -> DataFrame:
    """playlist_snapshots, read with the declared nested schema (or a narrower one).

    A narrower declared schema lets Parquet read only the listed leaves while
    still telling a null struct from a struct of nulls.
    """
    use_utc(spark)
    return spark.read.schema(schema).parquet(table_path(root, "playlist_snapshots"))


def playlists(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(PLAYLIST).parquet(table_path(root, "playlists"))


def raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of the raw zone with their text: path, size_bytes, modified_at, body."""
    use_utc(spark)
    return spark.read.schema(STORED_FILE).parquet(table_path(root, "raw_files"))


def staged_files(spark: SparkSession, root: str) -> DataFrame:
    """CSV files of the transformed zone with their text."""
    use_utc(spark)
    return spark.read.schema(STORED_FILE).parquet(table_path(root, "staged_files"))
