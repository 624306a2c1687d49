"""Order-insensitive comparison of a Spark job with a plain-SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("playlist_snapshots", "playlists", "raw_files", "staged_files")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, root: str, sql: str, max_show: int = 5) -> str | None:
    """None when the job and the statement return the same multiset of rows, else a message."""
    names, expected = duckdb_rows(root, sql)
    if list(spark_df.columns) != names:
        return f"columns differ: spark {spark_df.columns} vs sql {names}"
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    if got == want:
        return None
    extra = list((got - want).items())[:max_show]
    missing = list((want - got).items())[:max_show]
    return (
        f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}\n"
        f"  only in spark: {extra}\n  only in sql: {missing}"
    )
