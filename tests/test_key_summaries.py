"""Repeated keys over all loads, from the summaries of single days."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from trackflow.sources.key_summaries import store_summaries, surplus_to_date

FILES = "path string, modified_at timestamp, body string"


def _artists(name, day, keys):
    body = "artist_id,artist_name,external_url\n" + "".join(f"{key},name,link\n" for key in keys)
    return (f"transformed_data/artists_data/{name}.csv", dt.datetime(2024, 5, day, 12), body)


def test_days_add_up_and_repeating_one_changes_nothing(spark, tmp_path):
    folder = str(tmp_path / "keys")
    # An empty text is a key of its own, and so is a missing one.
    first = spark.createDataFrame([_artists("a", 1, ["x", "y", "x"]), _artists("b", 1, ['""', "", ""])], FILES)
    second = spark.createDataFrame([_artists("c", 3, ["x", "z", ""]), _artists("empty", 4, []), ("other/d.csv", dt.datetime(2024, 5, 5), "a\nb\n")], FILES)
    for files in (first, second, second, first):
        store_summaries(files, folder)
    rows = {(r.table_name, r.day.day): (r.rows_to_date, round(r.distinct_keys_est), round(r.surplus_est)) for r in surplus_to_date(spark, folder).collect()}
    assert rows == {("artists", 1): (6, 4, 2), ("artists", 3): (9, 5, 4)}


def test_many_keys_are_counted_within_two_percent(spark, tmp_path):
    files = [_artists(f"f{d}", d, [f"k{i}" for i in range(d * 20_000, d * 20_000 + 40_000)]) for d in range(1, 6)]
    store_summaries(spark.createDataFrame(files, FILES), str(tmp_path))
    for row in surplus_to_date(spark, str(tmp_path)).collect():
        exact = 20_000 * (row.day.day + 1)
        assert row.rows_to_date == 40_000 * row.day.day and abs(row.distinct_keys_est - exact) < 0.02 * exact
