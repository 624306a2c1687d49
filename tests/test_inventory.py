"""Fields of raw files, types of staged files and loads by month, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from trackflow.operators.inference import field_types, narrowest_type, value_kind
from trackflow.plans import files


def _documents(body):
    body = body.removeprefix("﻿")
    for texts in ([body], [line for line in body.splitlines() if line.strip()]):
        try:
            found = [json.loads(text) for text in texts]
            return found if all(isinstance(d, dict) for d in found) else []
        except ValueError:
            continue
    return []


def _walk(value, path, found):
    inside = value.items() if isinstance(value, dict) else ((None, v) for v in value) if isinstance(value, list) else ()
    for name, v in inside:
        at = f"{path}[]" if name is None else f"{path}.{name}" if path else name
        kind = next(k for k, t in {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "number": (int, float)}.items() if isinstance(v, t))
        found[at, kind] += 1
        _walk(v, at, found)


def test_every_field_is_counted(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    want = defaultdict(lambda: [0, 0, "~"])
    for path, body in spark.read.parquet(f"{root}/raw_files.parquet").select("path", "body").collect():
        if path.startswith("raw_data/to_processed/") and path.endswith(".json"):
            for document in _documents(body):
                found = Counter()
                _walk(document, "", found)
                for key, n in found.items():
                    row = want[key]
                    row[:] = row[0] + n, row[1] + 1, min(row[2], path)
    found = {(r.field_path, r.value_type): [r.value_count, r.document_count, r.first_file] for r in files.raw_field_inventory(spark, root).collect()}
    assert found == want and len(found) > 20


def test_odd_documents(spark):
    bodies = ['{"a.b": {"": [[1, "1"], []]}, "A": 1e3, "a": true}', '{"\\u0061": 80.0}', "{}"]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, body string").select("n", F.parse_json("body").alias("d"))
    found = Counter((r.n, r.field_path, r.value_type) for r in field_types(rows, "d", ["n"]).collect())
    assert found == Counter([
        (0, "a.b", "object"), (0, "a.b.", "array"), (0, "a.b.[]", "array"), (0, "a.b.[]", "array"), (0, "a.b.[][]", "number"), (0, "a.b.[][]", "string"),
        (0, "A", "number"), (0, "a", "boolean"), (1, "a", "number"),
    ])


def test_kinds_are_told_by_one_look_at_a_value(spark):
    cases = {
        "object": ["{}", '{"a": null}', '{"a": {"b": [1]}}'], "array": ["[]", "[null]", '[1, "x", {"b": 2}]', "[[{}]]"], "null": ["null"],
        "string": ['""', '"{}"', '"[1]"', '"true"', '"2024-01-01"'], "boolean": ["true", "false"], "number": ["0", "80.0", "1e300", "123456789012345678901234567890"],
    }
    rows = spark.createDataFrame([(kind, text) for kind, texts in cases.items() for text in texts], "want string, body string")
    found = rows.select("want", "body", value_kind(F.parse_json("body")).alias("found"))
    assert [r for r in found.collect() if r.want != r.found] == []
    once = rows.select(F.parse_json("body").alias("v")).select(value_kind(F.col("v")).alias("kind"))
    assert once._jdf.queryExecution().analyzed().toString().count("schema_of_variant(") == 1


def test_narrowest_types(spark):
    cases = {
        "integer": ["1", "-02", "+3", None], "decimal": ["1", "80.0"], "date": ["2024-02-29", None], "none": [None, None],
        "timestamp": ["2024-01-05 08:00:00+00:00", "2024-01-05T08:00:00.123Z", "2024-01-05 23:59:59"],
        "text": ["2023-02-29"], "text ": [" 1"], "text  ": ["1\n"], "text   ": ["2024-01-05", "2024-01-05 08:00:00"], "text    ": ["2024-01-05 24:00:00"], "text     ": [""], "text      ": ["1."],
        "none ": [],
    }
    rows = spark.createDataFrame(list(cases.items()), "want string, v array<string>")
    assert {r.want: r.found for r in rows.select("want", narrowest_type(F.col("v")).alias("found")).collect()} == {k: k.strip() for k in cases}


def test_types_of_all_files_add_up(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    found = files.staged_type_drift(spark, root).collect()
    with_rows = Counter(r.table_name for r in files.staged_file_verdicts(spark, root).collect() if r.records)
    totals = Counter()
    for r in found:
        totals[r.table_name, r.column_name] += r.files
        assert r.first_modified <= r.last_modified
    assert all(n == with_rows[table] for (table, _), n in totals.items()) and len(totals) == 16
