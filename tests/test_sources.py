"""CSV dialects, raw JSON framing, file listings and the warehouse ledger."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T
from trackflow.sources.csv_text import CHECKER_FORMAT, LOAD_FORMAT, explode_rows, parse_bodies

IV = [("i", T.LongType()), ("v", T.StringType())]


def _parse(spark, body, fmt=LOAD_FORMAT, columns=IV):
    files = spark.createDataFrame([("f.csv", body)], "path string, body string")
    parsed = parse_bodies(files, columns, fmt)
    status = parsed.select("status").first()[0]
    return status, [tuple(r)[2:] for r in explode_rows(parsed).collect()]


def test_load_format_quotes_nulls_and_spaces(spark):
    # A made-up file exercising quoting, line breaks, spaces and null markers.
    body = 'i,v\n1,"a ""q"", b"\n2,"line\nbreak"\n3, pad \n4,b\\s\n5,\n6,NULL\n7,null\n8,""\n9,NA\n,x\r\n11.0,"NULL"\n'
    status, rows = _parse(spark, body)
    assert status == "loaded"
    assert rows == [
        (1, 'a "q", b'), (2, "line\nbreak"), (3, " pad "), (4, "b\\s"), (5, None), (6, None), (7, None),
        (8, ""), (9, "NA"), (None, "x"), (11, "NULL"),
    ]


def test_checker_format_uses_wide_tokens_and_pads_short_records(spark):
    status, rows = _parse(spark, 'i,v\n1,NA\n2,""\n3\n', CHECKER_FORMAT, [("i", T.StringType()), ("v", T.StringType())])
    assert status == "loaded"
    assert rows == [("1", None), ("2", None), ("3", None)]


def test_index_column_is_dropped(spark):
    assert _parse(spark, ",i,v\n0,1,x\n") == ("loaded", [(1, "x")])


@pytest.mark.parametrize(
    "body", ["i,v\n1,x,extra\n", 'i,v\n1,"unclosed\n', "i,v\n1.5,x\n", "i,v\nabc,x\n", "i,v\n1\n"]
)
def test_load_format_rejects_whole_files(spark, body):
    # Deliberately broken files, made up for the test.
    assert _parse(spark, body) == ("rejected", [])


def test_quotes_inside_a_field_are_text(spark):
    assert _parse(spark, 'i,v\n1,x"y\n') == ("loaded", [(1, 'x"y')])


def test_header_only_file_loads_no_rows(spark):
    assert _parse(spark, "i,v\n") == ("loaded", [])


def test_staged_file_verdicts_agree_with_a_real_load(spark, data_root):
    from trackflow.plans import files

    root = os.path.join(data_root, "sf0.001")
    verdicts = {r.path: (r.table_name, r.status, r.records) for r in files.staged_file_verdicts(spark, root).collect()}
    loaded = {r.path: (r.table_name, r.status, r.rows_loaded) for r in files.bulk_load_tables(spark, root).collect()}
    assert verdicts == loaded
