"""What is in data that comes without a schema: fields of JSON documents, types of text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.session import checkpoint_root

#: How single values are named, by Spark's name for a variant's type; all others are numbers.
_KINDS = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}

_INTEGER = r"[+-]?[0-9]+"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"
_OFFSET = r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?"


def narrowest_type(values: Column) -> Column:
    """The first of integer, decimal, date, timestamp and text that all texts of an array fit; none if all are null.

    Dates and times must exist; white space around a value makes it text.
    """
    there = F.filter(values, lambda v: v.isNotNull())

    def all_fit(pattern: str) -> Column:
        return F.forall(there, lambda v: v.rlike(rf"^(?:{pattern})\z"))

    days = F.forall(there, lambda v: F.substring(v, 1, 10).try_cast("date").isNotNull())
    return (
        F.when(F.size(there) == 0, "none")
        .when(all_fit(_INTEGER), "integer")
        .when(all_fit(rf"{_INTEGER}(\.[0-9]+)?"), "decimal")
        .when(all_fit(_DATE) & days, "date")
        .when(all_fit(f"{_DATE}[T ]{_TIME}{_OFFSET}") & days, "timestamp")
        .otherwise("text")
    )


def value_kind(value: Column) -> Column:
    """Whether a variant is an object, array, string, number, boolean or null.

    Spark names a variant's type by going through all it holds.  Objects and arrays are told by a
    cast instead, which looks no deeper than their own members.
    """
    names = F.create_map(*[F.lit(name) for pair in _KINDS.items() for name in pair])
    return (
        F.when(F.try_variant_get(value, "$", "struct<>").isNotNull(), "object")
        .when(F.try_variant_get(value, "$", "array<boolean>").isNotNull(), "array")
        .otherwise(F.coalesce(F.try_element_at(names, F.schema_of_variant(value)), F.lit("number")))
    )


def field_types(documents: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """``keep``, field_path and value_type of every value inside the variants of ``column``.

    Names are joined by dots from the root, and a step into a list adds ``[]``, as in
    ``items[].track.name``.  The root itself gives no row.  The work goes level by level, each
    one read from the checkpoint of the one above.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    level = documents.select(*keep, F.lit("").alias("field_path"), F.col(column).alias("_value"))
    found = None
    while True:
        inner = level.lateralJoin(spark.tvf.variant_explode(F.col("_value").outer()))
        step = F.when(F.col("key").isNull(), F.concat("field_path", F.lit("[]"))).when(F.col("field_path") == "", F.col("key")).otherwise(F.concat_ws(".", "field_path", "key"))
        inner = inner.select(*keep, step.alias("field_path"), F.col("value").alias("_value"))
        inner = inner.withColumn("value_type", value_kind(F.col("_value")))
        has_members = F.col("value_type").isin("object", "array")
        # Each variant carries the names of its document's fields, so those that lead no further are dropped.
        inner = inner.withColumn("_value", F.when(has_members, F.col("_value"))).checkpoint()
        rows = inner.select(*keep, "field_path", "value_type")
        found = rows if found is None else found.unionByName(rows)
        level = inner.where(has_members).drop("value_type")
        if level.isEmpty():
            return found
