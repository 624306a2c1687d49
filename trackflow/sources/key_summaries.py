"""Small stored summaries of the keys that each day's files bring to the warehouse tables.

A key that is loaded twice can't be seen in one load alone, and counting keys over all loads means
reading them all again.  A summary (a HyperLogLog sketch of some ten kilobytes) can be merged with
others instead, so any number of days is counted from the summaries and never from the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.sources import warehouse
from trackflow.sources.csv_text import LOAD_FORMAT, parse_bodies

#: Two to this power is the number of cells of a summary: a standard error of 0.4%.
SUMMARY_BITS = 16
SCHEMA = "rows long, keys binary, table_name string, day date"


def store_summaries(files: DataFrame, folder: str) -> None:
    """Summarise staged files (path, modified_at, body), by table and day of modification, under ``folder``.

    Give all files of a day together: a day's summary replaces an earlier one of that day, so
    repeating a run changes nothing.  Files that the load rejects and files without records don't count.
    """
    routed = warehouse.route(files.select("path", "modified_at", "body"))
    for table, columns in warehouse.TABLE_COLUMNS.items():
        parsed = parse_bodies(routed.where(F.col("table_name") == table), columns, LOAD_FORMAT).where("status = 'loaded'")
        keys = parsed.select(F.to_date("modified_at").alias("day"), F.explode(F.col("rows")[columns[0][0]]).alias("key"))
        # Sketches pass over nulls and empty texts; here both are keys.
        text = F.coalesce(F.concat(F.lit("="), F.col("key")), F.lit("null"))
        days = keys.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(text, SUMMARY_BITS).alias("keys"))
        days.withColumn("table_name", F.lit(table)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "table_name", "day"
        ).parquet(folder)


def surplus_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """table_name, day, rows_to_date (exact), distinct_keys_est and surplus_est: rows beyond the first of each key.

    Each day builds on the merged summaries of the days before it.
    """
    days = spark.read.schema(SCHEMA).parquet(folder)
    so_far = Window.partitionBy("table_name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = days.select(
        "table_name", "day", F.sum("rows").over(so_far).alias("rows_to_date"), F.hll_union_agg("keys").over(so_far).alias("keys")
    )
    estimate = F.hll_sketch_estimate("keys").cast("double")
    return merged.select("table_name", "day", "rows_to_date", estimate.alias("distinct_keys_est")).withColumn(
        "surplus_est", F.col("rows_to_date") - F.col("distinct_keys_est")
    )
