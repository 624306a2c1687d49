"""Profiling: column summaries, value counts, row counts and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, stage: str) -> DataFrame:
    """stage, position, column_name, data_type, non_null, rows: one aggregate pass."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(df.schema.fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(stage).alias("stage"),
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString().upper()).alias("data_type"),
                F.col(f"_c{i}").alias("non_null"),
                F.col("_rows").alias("rows"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return counts.select(F.inline(rows))


def value_counts(df: DataFrame, column: str, count_name: str = "count", ordered: bool = False) -> DataFrame:
    """Rows per distinct non-null value; optionally most frequent first, ties by value."""
    out = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return out.orderBy(F.desc(count_name), F.col(column)) if ordered else out


def table_counts(tables: dict[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """One row per table with its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_column), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
