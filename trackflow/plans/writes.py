"""Jobs that write the raw and transformed zones and read back what they wrote."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow.functions import iso_timestamp, partial_date
from trackflow.operators import dedup, project
from trackflow.operators.snapshots import distinct_snapshots, split_copies
from trackflow.plans.tables import snapshots
from trackflow.schemas import ALBUM_COLUMNS, ARTIST_COLUMNS, SNAPSHOT, SONG_COLUMNS, struct_of
from trackflow.session import scratch_dir
from trackflow.sources.csv_text import LOAD_FORMAT, explode_rows, parse_bodies
from trackflow.sources.raw_json import land_snapshots, read_landed
from trackflow.sources.sinks import listing_many_folders, read_csv_files, write_csv_per_key, write_dated

DEFAULT_RUN_DATE = "2025-01-01"

SONG_NAMES = [n for n, _ in SONG_COLUMNS]
ALBUM_NAMES = [n for n, _ in ALBUM_COLUMNS]
ARTIST_NAMES = [n for n, _ in ARTIST_COLUMNS]


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def land_raw_snapshots(spark: SparkSession, root: str, run_time: str | None = None) -> DataFrame:
    """Land each distinct snapshot once as a JSON document and read back what this run wrote."""
    raw_dir = scratch_dir(spark, "raw")
    target = land_snapshots(snapshots(spark, root), raw_dir, run_time or _now())
    landed = read_landed(spark, target)
    return landed.select(
        "snapshot_id", "playlist_id", "captured_at",
        F.when(F.col("items").isNotNull(), F.size("items")).cast("bigint").alias("item_count"),
    )


def dedup_landed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Write one copy of every snapshot (all columns, plus how many copies landed) and report the copies."""
    out = scratch_dir(spark, "snapshots")
    snaps = snapshots(spark, root)
    names = [f.name for f in SNAPSHOT.fields]
    once, repeated = split_copies(snaps)
    one_copy = repeated.groupBy("snapshot_id").agg(
        *[F.first(c).alias(c) for c in names if c != "snapshot_id"], F.count(F.lit(1)).alias("copies")
    )
    one_copy = once.withColumn("copies", F.lit(1).cast("long")).unionByName(one_copy)
    one_copy.select(*names, "copies").write.mode("errorifexists").parquet(out)
    written = spark.read.parquet(out)
    return written.select("snapshot_id", "playlist_id", "captured_at", "landed_at", "copies")


def _songs_csv_rows(snaps: DataFrame, distinct: bool = False) -> DataFrame:
    songs = dedup.songs_first_per_snapshot(snaps, distinct)
    return songs.withColumn("song_added", F.date_format(iso_timestamp("song_added"), "yyyy-MM-dd HH:mm:ssxxx"))


def write_snapshot_csv(spark: SparkSession, root: str) -> DataFrame:
    """One songs CSV per snapshot (first row per song, UTC times), read back with the load format."""
    out = os.path.join(scratch_dir(spark, "transformed"), "songs_data", f"run={_stamp()}")
    write_csv_per_key(_songs_csv_rows(snapshots(spark, root), distinct=True), "snapshot_id", "item_pos", SONG_NAMES, out, f"song_transformed_{_stamp()}")
    columns = [(n, T.TimestampType() if n == "song_added" else t) for n, t in SONG_COLUMNS]
    text_columns = [(n, T.StringType() if n == "song_added" else t) for n, t in SONG_COLUMNS]
    parsed = parse_bodies(read_csv_files(spark, out, "snapshot_id"), text_columns, LOAD_FORMAT)
    rows = explode_rows(parsed, keep=["snapshot_id"])
    return rows.select(
        "snapshot_id", *[F.col(n).cast(t).alias(n) if n == "song_added" else F.col(n) for n, t in columns]
    )


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


ENTITY_FOLDERS = {"songs": "songs_data", "albums": "albums_data", "artists": "artists_data"}


def snapshot_transform(snaps: DataFrame, out_dir: str) -> None:
    """Per-snapshot transform: songs, albums and artists CSV files, one per snapshot and entity.

    File names carry the time of the run.  With a folder called ``transformed_data``, the
    warehouse loads what ``list_files`` finds beside it as it is.  Rows are the first per key within each snapshot; song_added is written as
    a UTC instant and release_date as a date (empty when they do not parse).
    """
    stamp = _stamp()
    snaps = distinct_snapshots(snaps.select("snapshot_id", "items")).persist(StorageLevel.MEMORY_AND_DISK)
    albums = dedup.albums_first_per_snapshot(snaps).withColumn(
        "release_date", F.date_format(partial_date("release_date"), "yyyy-MM-dd")
    )
    artists = dedup.artists_first_per_snapshot(snaps).withColumn("_order", F.struct("item_pos", "artist_pos"))
    write_csv_per_key(_songs_csv_rows(snaps), "snapshot_id", "item_pos", SONG_NAMES, os.path.join(out_dir, "songs_data"), f"song_transformed_{stamp}")
    write_csv_per_key(albums, "snapshot_id", "item_pos", ALBUM_NAMES, os.path.join(out_dir, "albums_data"), f"album_transformed_{stamp}")
    write_csv_per_key(artists, "snapshot_id", "_order", ARTIST_NAMES, os.path.join(out_dir, "artists_data"), f"artist_transformed_{stamp}")
    snaps.unpersist()


def snapshot_transform_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the per-snapshot transform and count the data records written per snapshot and entity.

    Each run writes to a new folder ``run=<time>`` below ``out_dir``.
    """
    out = os.path.join(out_dir or scratch_dir(spark, "transformed"), f"run={_stamp()}")
    snapshot_transform(snapshots(spark, root), out)
    parts = []
    for entity, folder in ENTITY_FOLDERS.items():
        files = read_csv_files(spark, os.path.join(out, folder), "snapshot_id")
        counted = files.select(
            "snapshot_id",
            # Data records = records after the header, quoted line breaks included.
            F.size(F.regexp_extract_all("body", F.lit(r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)(?:,(?:"(?:[^"]++|"")*+"|[^",\r\n]*+))*+\n'), 0)).alias("lines"),
        )
        parts.append(
            counted.groupBy("snapshot_id").agg((F.sum("lines") - F.count(F.lit(1))).cast("bigint").alias("rows"))
            .where(F.col("rows") > 0)
            .select("snapshot_id", F.lit(entity).alias("entity"), "rows")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Declared schemas of the batch datasets as read back, partition columns included.
SONGS_DATASET = struct_of(SONG_COLUMNS + [("dt", T.DateType())])
ALBUMS_DATASET = struct_of(ALBUM_COLUMNS + [("dt", T.DateType())])
ARTISTS_DATASET = struct_of(ARTIST_COLUMNS + [("dt", T.DateType())])


def batch_transform(snaps: DataFrame, out_dir: str, run_date: str, run: str | None = None) -> None:
    """Batch transform: songs, albums and artists deduplicated across all snapshots, as Parquet.

    Songs go under ``songs_data/dt=<run_date>/artist_id=<id>/``, albums and
    artists under ``<entity>_data/dt=<run_date>/``.  Each output scans only the
    nested fields it holds, which costs less than caching whole items.
    """
    items = snaps.select("snapshot_id", "items")
    songs = dedup.earliest_per_key(project.project_songs(items), "song_id").select(*SONG_NAMES)
    albums = dedup.earliest_per_key(project.project_albums(items), "album_id").select(*ALBUM_NAMES)
    artists = dedup.earliest_per_key(project.project_album_artists(items), "artist_id").select(*ARTIST_NAMES)
    write_dated(songs, os.path.join(out_dir, "songs_data"), run_date, ("artist_id",), run=run)
    write_dated(albums, os.path.join(out_dir, "albums_data"), run_date, run=run)
    write_dated(artists, os.path.join(out_dir, "artists_data"), run_date, run=run)


def read_batch_output(spark: SparkSession, out_dir: str, entity: str) -> DataFrame:
    schema = {"songs": SONGS_DATASET, "albums": ALBUMS_DATASET, "artists": ARTISTS_DATASET}[entity]
    with listing_many_folders(spark):
        data = spark.read.schema(schema).parquet(os.path.join(out_dir, ENTITY_FOLDERS[entity]))
    return data.select(*schema.names)


def batch_transform_parquet(
    spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE, out_dir: str | None = None
) -> DataFrame:
    """Run the batch transform and report rows and null keys per entity, read back from the files.

    Rows are added to what ``out_dir`` holds already, and the report covers all of it.
    """
    out = out_dir or scratch_dir(spark, "batch")
    batch_transform(snapshots(spark, root), out, run_date)
    keys = {"songs": "song_id", "albums": "album_id", "artists": "artist_id"}
    parts = [
        read_batch_output(spark, out, entity).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).alias("null_keys")
        ).select(F.lit(entity).alias("entity"), "rows", "null_keys")
        for entity, key in keys.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_dated_parquet(
    spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE, out_dir: str | None = None
) -> DataFrame:
    """Append the batch albums and artists under dt=<run_date>; the albums dataset read back."""
    out = out_dir or scratch_dir(spark, "dated")
    snaps = snapshots(spark, root).select("snapshot_id", "items")
    albums = dedup.earliest_per_key(project.project_albums(snaps), "album_id").select(*ALBUM_NAMES)
    artists = dedup.earliest_per_key(project.project_album_artists(snaps), "artist_id").select(*ARTIST_NAMES)
    write_dated(albums, os.path.join(out, "albums_data"), run_date)
    write_dated(artists, os.path.join(out, "artists_data"), run_date)
    return read_batch_output(spark, out, "albums")


def write_songs_by_artist(
    spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE, out_dir: str | None = None
) -> DataFrame:
    """Append the batch songs partitioned by dt and artist_id; the dataset read back."""
    out = out_dir or scratch_dir(spark, "by_artist")
    snaps = snapshots(spark, root).select("snapshot_id", "items")
    songs = dedup.earliest_per_key(project.project_songs(snaps), "song_id").select(*SONG_NAMES)
    write_dated(songs, os.path.join(out, "songs_data"), run_date, ("artist_id",))
    return read_batch_output(spark, out, "songs")


def concurrent_batch_runs(
    spark: SparkSession, root: str, runs: int = 3, run_date: str = DEFAULT_RUN_DATE, out_dir: str | None = None
) -> DataFrame:
    """Up to three overlapping batch runs appending to the same dated output.

    Each run writes below a ``run=<id>`` folder of its own with per-job staging, so
    the runs never touch each other's files, nor those of earlier calls.  Reports rows
    per run and entity.
    """
    out = out_dir or scratch_dir(spark, "concurrent")
    snaps = snapshots(spark, root)
    with ThreadPoolExecutor(max_workers=runs) as pool:
        for f in [pool.submit(batch_transform, snaps, out, run_date, uuid.uuid4().hex) for _ in range(runs)]:
            f.result()
    parts = []
    for entity in ENTITY_FOLDERS:
        schema = {"songs": SONGS_DATASET, "albums": ALBUMS_DATASET, "artists": ARTISTS_DATASET}[entity]
        schema = T.StructType(schema.fields + [T.StructField("run", T.StringType())])
        with listing_many_folders(spark):
            data = spark.read.schema(schema).parquet(os.path.join(out, ENTITY_FOLDERS[entity]))
        parts.append(data.groupBy("run").agg(F.count(F.lit(1)).alias("rows")).select("run", F.lit(entity).alias("entity"), "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
