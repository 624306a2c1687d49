"""Jobs over the raw and transformed zones: listings, readers, checks and warehouse loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackflow.operators.inference import field_types, narrowest_type
from trackflow.operators.quality import quality_report, require
from trackflow.operators.snapshots import length_or_null
from trackflow.plans.quality import RULES
from trackflow.plans.tables import raw_files, staged_files
from trackflow.schemas import ENTITIES, SONG_COLUMNS
from trackflow.session import checkpoint_root, scratch_dir
from trackflow.sources import warehouse
from trackflow.sources.csv_text import CHECKER_FORMAT, LOAD_FORMAT, explode_rows, parse_bodies
from trackflow.sources.files import latest_file, under_prefix
from trackflow.sources.raw_json import RAW_PREFIX, RAW_SUFFIX, explode_documents, parse_documents, quarantined

SONGS_STAGE = warehouse.STAGES["song"]


def filter_file_suffix(spark: SparkSession, root: str, suffix: str = RAW_SUFFIX) -> DataFrame:
    """Raw-zone files whose name ends exactly with ``suffix``."""
    return under_prefix(raw_files(spark, root), suffix=suffix).select("path", "size_bytes")


def latest_raw_file(
    spark: SparkSession, root: str, prefix: str = RAW_PREFIX, suffix: str = RAW_SUFFIX
) -> DataFrame:
    """The most recently modified raw file under ``prefix`` ending in ``suffix``; ties to the smallest path."""
    files = under_prefix(raw_files(spark, root), prefix, suffix)
    return latest_file(files).select("path", "modified_at", "size_bytes")


def list_stage_files(spark: SparkSession, root: str, prefix: str = warehouse.STAGES["albums"]) -> DataFrame:
    """Files under a stage prefix with their byte size and modification time."""
    return under_prefix(staged_files(spark, root), prefix).select("path", "size_bytes", "modified_at")


def read_raw_snapshots(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every document of every raw JSON file: path, doc_no, href, total and item_count.

    Path and reason of unreadable files are added to ``quarantine_dir`` in the same run.  Files are
    parsed once; what is kept of them for both results leaves the items out.
    """
    checkpoint_root(spark)
    files = under_prefix(raw_files(spark, root), RAW_PREFIX, RAW_SUFFIX).select("path", "body")
    heads = F.transform("documents", lambda d: F.struct(d["href"].alias("href"), d["total"].alias("total"), length_or_null(d["items"]).cast("bigint").alias("item_count")))
    parsed = parse_documents(files).select("path", "problem", heads.alias("documents")).checkpoint()
    quarantined(parsed).write.mode("append").parquet(quarantine_dir or scratch_dir(spark, "quarantine"))
    return explode_documents(parsed)


def quarantined_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw JSON files that hold no readable document, with the reason."""
    files = under_prefix(raw_files(spark, root), RAW_PREFIX, RAW_SUFFIX).select("path", "body")
    return quarantined(parse_documents(files))


def raw_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every field and type of value in the raw JSON files, with counts and the first file that has it."""
    files = under_prefix(raw_files(spark, root), RAW_PREFIX, RAW_SUFFIX).select("path", "body")
    documents = parse_documents(files, T.VariantType()).select("path", F.posexplode("documents").alias("doc_no", "document"))
    found = field_types(documents, "document", ["path", "doc_no"])
    by_document = found.groupBy("field_path", "value_type", "path", "doc_no").agg(F.count(F.lit(1)).alias("n"))
    return by_document.groupBy("field_path", "value_type").agg(
        F.sum("n").alias("value_count"), F.count(F.lit(1)).alias("document_count"), F.min("path").alias("first_file")
    )


def staged_type_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which types the columns of staged CSV files had, by the narrowest type that fits a file's values."""
    routed = warehouse.route(staged_files(spark, root).select("path", "modified_at", "body"))
    parts = []
    for table, columns in warehouse.TABLE_COLUMNS.items():
        names = [name for name, _ in columns]
        parsed = parse_bodies(routed.where(F.col("table_name") == table), [(name, T.StringType()) for name in names], LOAD_FORMAT)
        types = [F.struct(F.lit(name).alias("column_name"), narrowest_type(F.col("rows")[name]).alias("inferred_type")) for name in names]
        parts.append(parsed.where(F.size("rows") > 0).select("table_name", "modified_at", F.explode(F.array(*types)).alias("t")))
    found = parts[0].unionByName(parts[1]).unionByName(parts[2]).select("table_name", "t.*", "modified_at")
    return found.groupBy("table_name", "column_name", "inferred_type").agg(
        F.count(F.lit(1)).alias("files"), F.min("modified_at").alias("first_modified"), F.max("modified_at").alias("last_modified")
    )


def monthly_warehouse_loads(spark: SparkSession, root: str, target: str | None = None, database: str = "playlist_warehouse") -> DataFrame:
    """Load staged files month by month into tables that any session finds by name; what each run added.

    Each run is given all files modified before the month's end and loads those that no
    earlier run did, so loading into a ``target`` folder that has them adds nothing.
    """
    target = target or scratch_dir(spark, "warehouse")
    files = staged_files(spark, root).select("path", "modified_at", "body")
    month = F.trunc("modified_at", "month")
    months = [m for (m,) in warehouse.route(files).select(month).distinct().orderBy(month).collect()]
    reports = []
    for first in months:
        added = warehouse.load_new_files(spark, files.where(month <= F.lit(first)), target)
        warehouse.name_tables(spark, target, database)
        for table, counts in added.items():
            total = spark.newSession().table(f"{database}.{table}").count()
            reports.append((first, table, counts.loaded_files, counts.rejected_files, counts.rows, counts.null_keys, total))
    return spark.createDataFrame(
        reports, "month date, table_name string, loaded_files long, rejected_files long, rows_added long, null_keys long, total_rows long"
    )


def _newest_csv(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    files = staged_files(spark, root)
    newest = latest_file(under_prefix(files, prefix, ".csv").select("path", "modified_at")).first()
    if newest is None:
        raise FileNotFoundError(f"no .csv file under {prefix}")
    return files.where(F.col("path") == newest.path)


def _checked_records(spark: SparkSession, root: str, table: str, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """The newest file's records as text; a file that can't be parsed fails the job with its path."""
    parsed = parse_bodies(
        _newest_csv(spark, root, warehouse.STAGES[table]), [(name, T.StringType()) for name, _ in columns], CHECKER_FORMAT
    )
    error = F.raise_error(F.concat(F.lit("cannot parse "), F.col("path"), F.lit(": "), F.col("reason")))
    return explode_rows(parsed.withColumn("rows", F.when(F.col("status") == "rejected", error).otherwise(F.col("rows"))), keep=[])


def read_latest_csv(spark: SparkSession, root: str) -> DataFrame:
    """The records of the newest songs CSV file, as text, read with the checker's null tokens."""
    return _checked_records(spark, root, "song", SONG_COLUMNS)


def read_staged_csv(spark: SparkSession, root: str) -> DataFrame:
    """All records of every accepted songs CSV file, typed by the warehouse load format."""
    files = under_prefix(staged_files(spark, root), SONGS_STAGE, ".csv")
    return explode_rows(parse_bodies(files, SONG_COLUMNS, LOAD_FORMAT))


def quality_check_run(spark: SparkSession, root: str, fail_on_error: bool = False) -> DataFrame:
    """The nine checks on the newest staged CSV file of songs, albums and artists.

    ``fail_on_error`` raises after all nine checks ran if any failed.
    """
    tables = {}
    for name, (table, columns, _key, _required) in ENTITIES.items():
        tables[name] = (_checked_records(spark, root, table, columns), RULES[name])
    report = quality_report(tables)
    if fail_on_error:
        report = report.persist()
        require(report)
    return report


def load_checked_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load only the staged files whose records pass their checks; one verdict per file.

    A file is loaded whole if it has records, no null in a required column and no repeated
    key.  All checks run on every file.  Files that the warehouse folder ``target`` has from earlier
    runs are not loaded again.
    """
    files = staged_files(spark, root).select("path", "body")
    routed = warehouse.route(files)
    verdicts = None
    for table, columns, key, required in ENTITIES.values():
        parsed = parse_bodies(routed.where(F.col("table_name") == table), columns, LOAD_FORMAT)
        missing = [F.when(F.exists(F.col("rows")[c], F.isnull), F.lit(c)) for c in required]
        keys = F.array_distinct(F.col("rows")[key])
        found = parsed.select(
            "path", "table_name", F.col("status").alias("parsed"), F.size("rows").cast("long").alias("records"),
            F.coalesce(*missing).alias("null_column"), (F.size("rows") - F.size(keys)).cast("long").alias("surplus_keys"),
        )
        verdicts = found if verdicts is None else verdicts.unionByName(found)
    passed = (F.col("records") > 0) & F.col("null_column").isNull() & (F.col("surplus_keys") == 0)
    status = F.when(F.col("parsed") == "rejected", "rejected").when(passed, "loaded").otherwise("held")
    checkpoint_root(spark)
    verdicts = verdicts.select("path", "table_name", status.alias("status"), "records", "null_column", "surplus_keys").checkpoint()
    good = files.join(verdicts.where(F.col("status") == "loaded").select("path"), "path", "left_semi")
    warehouse.bulk_load(spark, good, target or scratch_dir(spark, "warehouse"))
    return verdicts


def bulk_load_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load every staged CSV file that the warehouse folder ``target`` doesn't have yet; per-file report.

    A second load over the same files loads nothing new, which is checked here.
    """
    target = target or scratch_dir(spark, "warehouse")
    files = staged_files(spark, root).select("path", "body")
    report = warehouse.bulk_load(spark, files, target)
    again = warehouse.bulk_load(spark, files, target)
    if again.limit(1).count() != 0:
        raise AssertionError("a second load picked up files that were already loaded")
    return report


def verify_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three warehouse tables after loading every staged file."""
    target = scratch_dir(spark, "warehouse")
    files = staged_files(spark, root).select("path", "body")
    warehouse.bulk_load(spark, files, target)
    counts = warehouse.table_counts(spark, target)
    warehouse.bulk_load(spark, files, target)
    if sorted(counts.collect()) != sorted(warehouse.table_counts(spark, target).collect()):
        raise AssertionError("a second load changed the table counts")
    return counts


def scan_loaded_table(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the song table after one load of all staged files."""
    target = scratch_dir(spark, "warehouse")
    warehouse.bulk_load(spark, staged_files(spark, root).select("path", "body"), target)
    return warehouse.scan_table(spark, target, "song")


def staged_file_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per staged CSV file: target table, whether the load format accepts it, why not, and its records.

    A dry run of the warehouse load: nothing is written.
    """
    routed = warehouse.route(staged_files(spark, root).select("path", "body"))
    parts = []
    for table, columns in warehouse.TABLE_COLUMNS.items():
        parsed = parse_bodies(routed.where(F.col("table_name") == table), columns, LOAD_FORMAT)
        parts.append(
            parsed.select(
                "path", "table_name", "status", "reason",
                F.when(F.col("status") == "loaded", F.size("rows")).otherwise(0).cast("bigint").alias("records"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
