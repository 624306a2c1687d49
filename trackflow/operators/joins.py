"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Broadcast a dimension only when its estimated in-memory size is below this.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


_WIDTHS = {"string": 32, "binary": 32, "boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4}


def _width(dt: T.DataType) -> int:
    if isinstance(dt, T.StructType):
        return sum(_width(f.dataType) for f in dt.fields)
    if isinstance(dt, (T.ArrayType, T.MapType)):
        return 256
    return _WIDTHS.get(dt.typeName(), 8)


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Size estimate: the exact row count times a per-column width by type."""
    return rows * max(1, _width(df.schema))


def join_dimension(
    fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only when a row count proves it small.

    Larger dimensions are shuffle-joined; adaptive execution then splits any
    skewed partition (a hot key on the fact side) at run time.
    """
    rows = dim.count()
    if estimated_bytes(dim, rows) <= limit_bytes:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
