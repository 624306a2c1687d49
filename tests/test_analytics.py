"""Jobs without a plain-SQL statement, checked against brute-force answers."""

from __future__ import annotations

import json
import math
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from trackflow.operators import merge
from trackflow.operators.snapshots import distinct_snapshots
from trackflow.plans import approx, files, graph
from trackflow.plans.tables import snapshots

DATASETS = ["odd", "sf0.01"]


def _root(data_root, dataset):
    root = os.path.join(data_root, dataset)
    if not os.path.isdir(root):
        pytest.skip(f"no {dataset} tables")
    return root


def _track_artist_lists(root):
    _, rows = duckdb_rows(
        root,
        """SELECT [a.id FOR a IN u.item.track.artists] FROM playlist_snapshots s, UNNEST(s.items) AS u(item)
           WHERE u.item.track IS NOT NULL""",
    )
    _, album = duckdb_rows(
        root,
        "SELECT u.item.track.album.artists[1].id FROM playlist_snapshots s, UNNEST(s.items) AS u(item)",
    )
    return [r[0] or [] for r in rows], [r[0] for r in album]


@pytest.mark.parametrize("dataset", DATASETS)
def test_components_match_union_find(spark, data_root, dataset):
    root = _root(data_root, dataset)
    lists, album_artists = _track_artist_lists(root)
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node in [a for lst in lists for a in lst if a is not None] + [a for a in album_artists if a is not None]:
        parent.setdefault(node, node)
    for lst in lists:
        ids = [a for a in lst if a is not None]
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.artist_id: (r.component, r.size) for r in graph.artist_collab_components(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_songs_within_five_percent(spark, data_root, dataset):
    root = _root(data_root, dataset)
    _, exact = duckdb_rows(
        root,
        """WITH s AS (SELECT DISTINCT snapshot_id, CAST(timezone('UTC', captured_at) AS DATE) AS day, items FROM playlist_snapshots)
           SELECT day, (SELECT count(*) FROM s s2 WHERE s2.day = s.day) AS snaps, count(DISTINCT u.item.track.id)
           FROM s, UNNEST(s.items) AS u(item) WHERE u.item.track.id IS NOT NULL GROUP BY day""",
    )
    got = {r.day: (r.snapshots, r.distinct_songs_est) for r in approx.approx_distinct_songs_daily(spark, root).collect()}
    assert set(got) == {d for d, _, _ in exact}
    for day, snaps, distinct in exact:
        assert got[day][0] == snaps
        assert abs(got[day][1] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("dataset", DATASETS)
def test_popularity_quantiles_are_members_within_rank_bounds(spark, data_root, dataset):
    root = _root(data_root, dataset)
    _, rows = duckdb_rows(
        root,
        """WITH s AS (SELECT * FROM playlist_snapshots QUALIFY row_number() OVER (PARTITION BY snapshot_id) = 1)
           SELECT playlist_id, list_sort(list(u.item.track.popularity)) FROM s, UNNEST(s.items) AS u(item)
           WHERE u.item.track.popularity IS NOT NULL GROUP BY playlist_id""",
    )
    got = {r.playlist_id: r for r in approx.approx_popularity_quantiles(spark, root).collect()}
    assert set(got) == {p for p, _ in rows}
    for playlist, values in rows:
        n = len(values)
        r = got[playlist]
        assert r.n_values == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target, slack = math.ceil(q * n), 0.01 * n
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{value} is not a value of {playlist}"
            assert ranks[0] - slack <= target <= ranks[-1] + slack


@pytest.mark.parametrize("dataset", DATASETS)
def test_top_songs_cover_every_clear_leader(spark, data_root, dataset):
    root = _root(data_root, dataset)
    _, counts = duckdb_rows(
        root,
        """WITH s AS (SELECT * FROM playlist_snapshots QUALIFY row_number() OVER (PARTITION BY snapshot_id) = 1)
           SELECT u.item.track.id, count(*) FROM s, UNNEST(s.items) AS u(item)
           WHERE u.item.track.id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC""",
    )
    total = sum(c for _, c in counts)
    true = dict(counts)
    got = {r.song_id: r.count_est for r in approx.approx_top_songs(spark, root).collect()}
    assert len(got) <= 100
    for song, est in got.items():
        assert abs(est - true[song]) <= 0.001 * total
    hundredth = counts[min(99, len(counts) - 1)][1]
    for song, c in counts:
        if c >= hundredth + 0.002 * total:
            assert song in got


def _python_documents(body):
    body = body[1:] if body.startswith("﻿") else body
    if not body.strip():
        return []
    try:
        doc = json.loads(body)
        return [doc] if isinstance(doc, dict) else None
    except ValueError:
        pass
    lines = [line for line in re.split(r"\r?\n", body) if line.strip()]
    docs = []
    for line in lines:
        try:
            doc = json.loads(line)
        except ValueError:
            return None
        if not isinstance(doc, dict):
            return None
        docs.append(doc)
    return docs


@pytest.mark.parametrize("dataset", DATASETS)
def test_raw_snapshot_reader_matches_python_json(spark, data_root, dataset):
    root = _root(data_root, dataset)
    con = duckdb.connect()
    bodies = con.execute(
        f"SELECT path, body FROM read_parquet('{root}/raw_files.parquet') "
        "WHERE starts_with(path, 'raw_data/to_processed/') AND ends_with(path, '.json')"
    ).fetchall()
    want, bad = [], []
    for path, body in bodies:
        docs = _python_documents(body)
        if docs is None:
            bad.append(path)
            continue
        for i, d in enumerate(docs, 1):
            items = d.get("items")
            want.append((path, i, d.get("href"), d.get("total"), len(items) if isinstance(items, list) else None))
    got = [tuple(r) for r in files.read_raw_snapshots(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sorted(r.path for r in files.quarantined_raw_files(spark, root).collect()) == sorted(bad)


@pytest.mark.parametrize("dataset", DATASETS)
def test_merging_in_any_batches_equals_one_merge(spark, data_root, dataset):
    root = _root(data_root, dataset)
    snaps = distinct_snapshots(snapshots(spark, root).select("snapshot_id", "captured_at", "landed_at", "items"))
    whole = merge.song_summary(snaps)
    late_first = snaps.orderBy(F.desc("landed_at"))
    parts = late_first.randomSplit([0.3, 0.3, 0.4], seed=7)
    current = None
    for part in parts:
        current = merge.combine(current, merge.song_summary(part), "song_id")
    cols = ["song_id", "latest", "first_seen", "last_seen", "captures"]
    a = whole.select(*cols)
    b = current.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("dataset", ["odd"])
def test_keyed_merge_is_idempotent_and_order_free(spark, data_root, dataset, tmp_path):
    from trackflow.sources.keyed import merge_into, read_current

    root = _root(data_root, dataset)
    snaps = snapshots(spark, root).select("snapshot_id", "captured_at", "landed_at", "items")
    newest_first = snaps.orderBy(F.desc("landed_at")).randomSplit([0.5, 0.5], seed=3)
    table = str(tmp_path / "songs")
    for part in newest_first:
        merge_into(spark, table, part, "songs")
    merge_into(spark, table, snaps, "songs")
    stepwise = read_current(spark, table, "songs")
    once_table = str(tmp_path / "songs_once")
    merge_into(spark, once_table, snaps, "songs")
    once = read_current(spark, once_table, "songs")
    assert stepwise.exceptAll(once).count() == 0 and once.exceptAll(stepwise).count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_items_json_round_trips_for_every_snapshot(spark, data_root, dataset):
    from trackflow.plans import scalars

    root = _root(data_root, dataset)
    out = scalars.items_json_roundtrip(spark, root)
    rows = out.collect()
    _, distinct = duckdb_rows(root, "SELECT count(DISTINCT snapshot_id) FROM playlist_snapshots")
    assert len(rows) == distinct[0][0] == len({r.snapshot_id for r in rows})
    assert all(r.roundtrip_equal for r in rows)


def test_concurrent_batch_runs_each_write_a_full_run(spark, data_root, tmp_path):
    from trackflow.plans import writes

    root = _root(data_root, "odd")
    single = {r.entity: r.rows for r in writes.batch_transform_parquet(spark, root).collect()}
    runs = {}
    out = str(tmp_path / "dated")
    assert writes.concurrent_batch_runs(spark, root, out_dir=out).select("run").distinct().count() == 3
    for r in writes.concurrent_batch_runs(spark, root, out_dir=out).collect():
        runs.setdefault(r.run, {})[r.entity] = r.rows
    # The second call adds three runs and leaves the first three alone.
    assert len(runs) == 6
    assert all(counts == single for counts in runs.values())
