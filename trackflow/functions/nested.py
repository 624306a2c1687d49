"""Null-safe access to nested struct and array fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackflow.functions._util import as_col


def nested_field(c: Column | str, path: str) -> Column:
    """Read ``path`` (dot separated) under a struct column; null when any level is null."""
    return reduce(lambda acc, name: acc.getField(name), path.split("."), as_col(c))


def array_first(arr: Column | str) -> Column:
    """First element of an array; null for a null or empty array, never an error."""
    return F.get(as_col(arr), 0)


def first_field(arr: Column | str, field: str) -> Column:
    """A field of the first element of an array of structs, or null."""
    return array_first(arr).getField(field)
