"""Jobs from raw and staged files to tables, on files written by hand for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import types as T
from trackflow.plans import files, flatten, playlists, raw
from trackflow.schemas import SNAPSHOT, STORED_FILE
from trackflow.session import checkpoint_root
from trackflow.sources.csv_text import CHECKER_FORMAT, LOAD_FORMAT, explode_rows, parse_bodies

DAY = dt.datetime(2024, 5, 1, 8)
HEADER = "song_id,song_name,duration_ms,url,popularity,song_added,album_id,artist_id\n"


def _item(song, album="al1", artist="ar1", name="n", added="2024-01-05T08:00:00Z"):
    credit = {"id": artist, "name": f"{artist} name", "href": "h"}
    return {"added_at": added, "track": {
        "id": song, "name": name, "duration_ms": 1000, "popularity": 5, "external_urls": {"web": "u"}, "artists": [credit],
        "album": {"id": album, "name": f"{album} name", "release_date": "2019-05", "total_tracks": 3, "external_urls": {"web": "u"}, "artists": [credit]},
    }}


def _files(spark, tmp_path, table, bodies):
    rows = [(path, len(body.encode()), DAY, body) for path, body in bodies.items()]
    spark.createDataFrame(rows, STORED_FILE).write.parquet(str(tmp_path / f"{table}.parquet"))
    return str(tmp_path)


@pytest.fixture
def raw_root(spark, tmp_path):
    doc = lambda *items: {"href": "h", "total": len(items), "items": list(items)}
    first, second = doc(_item("s1", name="late"), _item("s2")), doc(_item("s1", name='early, "x"'), _item("s1", "al2", "ar2"))
    return _files(spark, tmp_path, "raw_files", {
        "raw_data/to_processed/b.json": json.dumps(first),
        "raw_data/to_processed/a.json": json.dumps(second, indent=2),
        "raw_data/to_processed/cut.json": json.dumps(first)[:-20],
        "raw_data/to_processed/two.json": json.dumps(doc(_item("s3"))) + "\n" + json.dumps(doc()),
        "raw_data/to_processed/archive/c.json": json.dumps(doc(_item("s4", "al4", "ar4"))),
        "raw_data/to_processed/note.txt": "a note",
    })


def test_raw_files_become_datasets(spark, raw_root, tmp_path):
    out = str(tmp_path / "out")
    found = raw.raw_files_to_datasets(spark, raw_root, out, "2025-02-03").collect()
    assert sorted((r.entity, r.id, r.name) for r in found) == [
        ("albums", "al1", "al1 name"), ("albums", "al2", "al2 name"), ("artists", "ar1", "ar1 name"), ("artists", "ar2", "ar2 name"),
        ("songs", "s1", 'early, "x"'), ("songs", "s2", "n"), ("songs", "s3", "n"),
    ]
    assert spark.read.parquet(f"{out}/songs_data").where("dt = '2025-02-03' and artist_id = 'ar1'").count() == 3
    assert [r.path for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["raw_data/to_processed/cut.json"]


def _records(spark, body, fmt):
    columns = [("a", T.StringType()), ("b", T.LongType() if fmt is LOAD_FORMAT else T.StringType())]
    parsed = parse_bodies(spark.createDataFrame([("p", body)], "path string, body string"), columns, fmt)
    return [tuple(r)[2:] for r in explode_rows(parsed).orderBy("record_no").collect()], parsed.first().status


def test_odd_csv_fields(spark):
    assert _records(spark, "a,b\r\nx\ry,1\r\nz\r,2", LOAD_FORMAT) == ([("x\ry", 1), ("z\r", 2)], "loaded")
    assert _records(spark, 'a,b\nx,"1\n"\n', LOAD_FORMAT) == ([], "rejected")
    assert _records(spark, 'a,b\n12" mix,1\n', LOAD_FORMAT) == ([('12" mix', 1)], "loaded")
    assert _records(spark, '"b","a"\n1,12" mix\n"2","x ""y"" \r"\n', CHECKER_FORMAT) == ([('12" mix', "1"), ('x "y" \r', "2")], "loaded")
    long = "x" * 200_000
    assert _records(spark, f"a,b\n{long},1\n", LOAD_FORMAT) == ([(long, 1)], "loaded")


def test_a_file_that_the_checker_cannot_parse_is_named(spark, tmp_path):
    path = "transformed_data/songs_data/open.csv"
    root = _files(spark, tmp_path, "staged_files", {path: HEADER + 's1,"never closed'})
    with pytest.raises(Exception, match=path):
        files.read_latest_csv(spark, root).collect()


def _snapshots(spark, items, n=1):
    rows = [(f"p{i}", f"list{i}", DAY + dt.timedelta(days=i), DAY, "h", None, items) for i in range(n)]
    return spark.createDataFrame(rows, SNAPSHOT)


def test_reach_and_catalogue(spark, tmp_path):
    rows = _snapshots(spark, [_item("s1"), _item("s2", None, "ar2"), _item("s3", "al1", None)], 8)  # Wednesday to Wednesday
    rows.unionByName(rows.limit(1)).write.parquet(str(tmp_path / "playlist_snapshots.parquet"))
    reach = {(r.artist_id, str(r.week)): (r.playlists, r.items) for r in playlists.artist_reach_weekly(spark, str(tmp_path)).collect()}
    assert reach == {(a, w): (n, n) for a in ("ar1", "ar2") for w, n in (("2024-04-29", 5), ("2024-05-06", 3))}
    catalogue = {r.song_id: (r.album_name, str(r.release_date), r.artist_name) for r in flatten.song_catalog(spark, str(tmp_path)).collect()}
    assert catalogue == {"s1": ("al1 name", "2019-05-01", "ar1 name"), "s2": (None, "None", "ar2 name"), "s3": ("al1 name", "2019-05-01", None)}


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)
        getConf = staticmethod(dict)

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())


def test_what_the_load_format_accepts(spark, tmp_path):
    columns = [("a", T.StringType()), ("b", T.LongType())]
    bodies = {
        "wide header": "x,y,z\nm,1\n", "empty": "", "inch": 'a,b\n12" mix,1\n', "quoted index": '"",a,b\n0,m,1\n', "unclosed": 'a,b\n"m,1\n',
        "short": "a,b\nm\n", "number": "a,b\nm,1.5\n", "header only": "a,b",
    }
    parsed = parse_bodies(spark.createDataFrame(list(bodies.items()), "path string, body string"), columns, LOAD_FORMAT)
    found = {r.path: [tuple(x) for x in r.rows] if r.status == "loaded" else None for r in parsed.collect()}
    assert found == {
        "wide header": [("m", 1)], "empty": [], "inch": [('12" mix', 1)], "quoted index": [("m", 1)], "unclosed": None, "short": None, "number": None, "header only": [],
    }
