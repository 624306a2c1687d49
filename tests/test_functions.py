"""Scalar functions on hand-built values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trackflow.functions import (
    array_first,
    first_field,
    nested_field,
    id_from_url,
    json_roundtrip_equal,
    null_tokens,
    to_json_text,
)
from trackflow.schemas import ITEMS
from tests.builders import AL1, item, track


def _values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_id_from_url_keeps_text_after_last_slash(spark):
    got = _values(spark, ["https://h/p/abc", "https://h/p/abc?si=1", "https://h/p/abc/", "app:playlist:xyz", None], id_from_url)
    assert got == ["abc", "abc?si=1", "", "app:playlist:xyz", None]


def test_null_tokens_match_exactly(spark):
    got = _values(spark, ["NULL", "null", "", "Null", " null", "NA", "None", "nan", "Real", None], null_tokens)
    assert got == [None, None, None, "Null", " null", "NA", "None", "nan", "Real", None]


def test_json_roundtrip_keeps_nulls_order_and_unicode(spark):
    items = [
        item("2024-01-05T08:00:00Z", track("T9", 'Ça "va" 🎵\nok', None, 3, AL1, [])),
        item(None, None),
        item("x", track(None, "", 1, None, None, ["A", None])),
    ]
    df = spark.createDataFrame([(items,), ([],), (None,)], f"items {ITEMS.simpleString()}")
    out = df.select(json_roundtrip_equal("items", to_json_text("items"), ITEMS).alias("ok"), to_json_text("items").alias("j"))
    rows = out.collect()
    assert [r.ok for r in rows] == [True, True, True]
    assert rows[2].j is None


def test_nested_field_and_array_first_are_null_safe(spark):
    rows = [item("x", track("T1", "n", 1, 1, AL1, ["A1", "A2"])), item("y", None), item("z", track("T2", "m", 1, 1, None, []))]
    df = spark.createDataFrame([(r,) for r in rows], f"it {ITEMS.elementType.simpleString()}")
    got = df.select(
        nested_field("it", "track.album.external_urls.web"),
        first_field("it.track.artists", "id"),
        array_first("it.track.album.artists"),
    ).collect()
    assert [tuple(r)[:2] for r in got] == [("https://example.com/album/AL1", "A1"), (None, None), (None, None)]
    assert got[0][2].id == "AR1" and got[2][2] is None
