"""Run a named job: ``python -m trackflow <job> <root>``.

``root`` is the folder of landed tables, or for a continuous job the folder it watches.  Other
arguments of a job are given as ``--set name=value``, such as ``--set out_dir=/data/transformed``.
A table that a job returns is shown (``--show``) or written as Parquet (``--out``).  Continuous
jobs load what has arrived and end, or go on with ``--set available_now=no``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trackflow.plans import albums, approx, files, flatten, graph, playlists, quality, raw, scalars, trends, upserts, writes
from trackflow.streaming import archive
from trackflow.streaming import jobs as streams

MODULES = [flatten, albums, quality, scalars, playlists, approx, graph, upserts, files, raw, trends, writes]


def jobs() -> dict[str, Callable]:
    """Every public ``(spark, root)`` job function of the plan modules and every continuous job, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = str(sig.return_annotation) == "DataFrame"
            if (
                fn.__module__ == module.__name__
                and not name.startswith("_")
                and list(sig.parameters)[:2] == ["spark", "root"]
                and returns_frame
            ):
                found[name] = fn
    for name, fn in [*inspect.getmembers(streams, inspect.isfunction), *inspect.getmembers(archive, inspect.isfunction)]:
        if name.startswith("start_"):
            found[name.removeprefix("start_")] = fn
    return found


def arguments(fn: Callable, given: list[str]) -> dict[str, object]:
    """``name=value`` texts as keyword arguments of a job; a ValueError names what is wrong."""
    known = dict(list(inspect.signature(fn).parameters.items())[2:])
    values = {}
    for name, _, text in (pair.partition("=") for pair in given):
        if name not in known:
            raise ValueError(f"no argument {name}; known: {', '.join(known) or 'none'}")
        kind = str(known[name].annotation)
        values[name] = int(text) if kind.startswith("int") else text in ("yes", "true") if kind == "bool" else text
    missing = [n for n, p in known.items() if p.default is p.empty and n not in values]
    if missing:
        raise ValueError(f"missing: {', '.join(f'--set {n}=...' for n in missing)}")
    return values


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="trackflow", description=__doc__)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root", help="folder holding playlist_snapshots.parquet and the other landed tables")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="another argument of the job")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    try:
        extra = arguments(available[args.job], args.set)
    except ValueError as problem:
        parser.error(str(problem))
    spark = SparkSession.builder.appName(f"trackflow-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root, **extra)
    if not isinstance(result, DataFrame):
        result.awaitTermination()
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
