"""Named jobs over the landed tables.

Each job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the Parquet tables (``playlist_snapshots.parquet``,
``playlists.parquet``, ``raw_files.parquet``, ``staged_files.parquet``).
Jobs with a plain-SQL statement of their result keep it in a ``<job>.sql``
file beside this package's modules; :func:`reference_sql` returns it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of what job ``name`` returns, over tables named as in ``root``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
