"""Physical plans stay in the JVM and read only the nested fields a job needs."""

from __future__ import annotations

import os

import pytest

from trackflow.plans import albums, files, flatten, playlists, upserts

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_release_date_counts_read_two_album_fields(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    plan = _plan(albums.albums_per_release_date(spark, os.path.join(data_root, "sf0.001")))
    assert "items:array<struct<track:struct<album:struct<id:string,release_date:string>>>>" in plan


def test_item_listing_reads_only_item_heads(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    plan = _plan(flatten.explode_items(spark, os.path.join(data_root, "sf0.001")))
    assert "items:array<struct<added_at:string,track:struct<id:string>>>" in plan


def test_upsert_plan_has_no_python(spark, data_root):
    plan = _plan(upserts.upsert_albums(spark, os.path.join(data_root, "sf0.001")))
    assert not [op for op in PYTHON_OPERATORS if op in plan]


@pytest.mark.parametrize(
    "job", [flatten.songs_first_per_snapshot, flatten.songs_dedup_batch, flatten.explode_items], ids=lambda j: j.__name__
)
def test_dedup_jobs_shuffle_once(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
