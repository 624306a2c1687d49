"""From the raw zone's JSON files to datasets and warehouse tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.operators import dedup, project
from trackflow.plans.tables import raw_files
from trackflow.plans.writes import DEFAULT_RUN_DATE, ENTITY_FOLDERS, snapshot_transform
from trackflow.session import checkpoint_root, scratch_dir
from trackflow.sources import warehouse
from trackflow.sources.files import under_prefix
from trackflow.sources.raw_json import RAW_PREFIX, RAW_SUFFIX, explode_documents, parse_documents, quarantined
from trackflow.sources.sinks import read_csv_files, write_dated

#: Where the first row of each key is looked for.
_ORDER = ("path", "doc_no", "item_pos")


def documents(files: DataFrame, quarantine_dir: str) -> DataFrame:
    """path, doc_no and items of all documents in raw files (path, body); unreadable files go to quarantine."""
    checkpoint_root(files.sparkSession)
    parsed = parse_documents(files.select("path", "body")).checkpoint()
    quarantined(parsed).write.mode("append").parquet(quarantine_dir)
    return explode_documents(parsed).select("path", "doc_no", "items")


def raw_files_to_datasets(
    spark: SparkSession, root: str, out_dir: str | None = None, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Songs, albums and artists of all files directly in the raw folder, one row per key, as Parquet.

    Datasets are appended below ``out_dir`` under the run date (songs also by artist), and
    all of their rows are returned in one layout.
    """
    out_dir = out_dir or scratch_dir(spark, "datasets")
    files = under_prefix(raw_files(spark, root), RAW_PREFIX, RAW_SUFFIX)
    files = files.where(~F.substring("path", F.lit(len(RAW_PREFIX) + 1), F.length("path")).contains("/"))
    docs = documents(files, os.path.join(out_dir, "quarantine"))
    keep = ["path", "doc_no"]
    tables = {
        "songs": dedup.earliest_per_key(project.project_songs(docs, keep), "song_id", _ORDER),
        "albums": dedup.earliest_per_key(project.project_albums(docs, keep), "album_id", _ORDER),
        "artists": dedup.earliest_per_key(project.project_album_artists(docs, keep), "artist_id", _ORDER),
    }
    tables = {name: rows.drop(*_ORDER).checkpoint() for name, rows in tables.items()}
    for name, rows in tables.items():
        write_dated(rows, os.path.join(out_dir, ENTITY_FOLDERS[name]), run_date, ("artist_id",) if name == "songs" else ())
    names = {
        "songs": {"song_id": "id", "song_name": "name"},
        "albums": {"album_id": "id"},
        "artists": {"artist_id": "id", "artist_name": "name", "external_url": "url"},
    }
    parts = [rows.withColumnsRenamed(names[name]).withColumn("entity", F.lit(name)) for name, rows in tables.items()]
    return parts[0].unionByName(parts[1], True).unionByName(parts[2], True).select(
        "entity", "id", "name", "url", "duration_ms", "popularity", "song_added", "album_id", "artist_id", "release_date", "total_tracks"
    )


def raw_files_to_warehouse(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Transform each raw document to CSV files, load those, and report the rows that each one added."""
    out_dir = out_dir or scratch_dir(spark, "etl")
    docs = documents(under_prefix(raw_files(spark, root), RAW_PREFIX, RAW_SUFFIX), os.path.join(out_dir, "quarantine"))
    name = F.concat_ws("#", "path", "doc_no")
    snapshot_transform(docs.select(name.alias("snapshot_id"), "items"), out_dir)
    staged = None
    for table, prefix in warehouse.STAGES.items():
        files = read_csv_files(spark, os.path.join(out_dir, os.path.basename(prefix.rstrip("/"))), "snapshot_id")
        files = files.select(F.concat(F.lit(prefix), "snapshot_id", F.lit(".csv")).alias("path"), "body")
        staged = files if staged is None else staged.unionByName(files)
    report = warehouse.bulk_load(spark, staged, os.path.join(out_dir, "warehouse"))
    document = F.regexp_extract("path", r"(?s)^transformed_data/[a-z]+_data/(.*)#([0-9]+)\.csv\z", 1)
    number = F.regexp_extract("path", r"#([0-9]+)\.csv\z", 1).cast("int")
    return report.where("rows_loaded > 0").select(document.alias("path"), number.alias("doc_no"), "table_name", "rows_loaded")
