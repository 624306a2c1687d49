"""Small hand-built snapshots for tests (all ids, names and links are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from trackflow.schemas import SNAPSHOT


def artist(aid):
    return None if aid is None else {"id": aid, "name": f"Artist {aid}", "href": f"https://example.com/artist/{aid}"}


def album(aid, name, release, total, artists):
    return {
        "id": aid,
        "name": name,
        "release_date": release,
        "total_tracks": total,
        "external_urls": {"web": f"https://example.com/album/{aid}"},
        "artists": [artist(a) for a in artists],
    }


def track(tid, name, duration, popularity, alb, artists):
    return {
        "id": tid,
        "name": name,
        "duration_ms": duration,
        "popularity": popularity,
        "external_urls": {"web": f"https://example.com/track/{tid}"},
        "artists": [artist(a) for a in artists],
        "album": alb,
    }


def item(added, trk):
    return {"added_at": added, "track": trk}


def snapshot(sid, items, playlist="P1", captured=None, landed=None, total=None):
    captured = captured or dt.datetime(2024, 1, 10, 12, 0, 0)
    return {
        "snapshot_id": sid,
        "playlist_id": playlist,
        "captured_at": captured,
        "landed_at": landed or captured + dt.timedelta(seconds=30),
        "href": f"https://api.example.com/v1/playlists/{playlist}/tracks",
        "total": total if total is not None else (len(items) if items is not None else 0),
        "items": items,
    }


def frame(spark, snapshots):
    return spark.createDataFrame(snapshots, SNAPSHOT)


AL1 = album("AL1", "First", "2019-03-15", 10, ["AR1"])
AL2 = album("AL2", "Mix", "1999", 20, ["AR9"])
AL3 = album("AL3", "Duet", "2005-07", 2, ["AR2", "AR4"])
AL4 = album("AL4", "Last", "1999-01-01", 1, ["AR5"])


def golden(spark):
    """Two snapshots that separate the per-snapshot and the batch transforms."""
    s1 = snapshot(
        "s1.json",
        [
            item("2024-01-05T08:00:00Z", track("TR1", "Run", 200000, 80, AL1, ["AR1", "AR2"])),
            item("2024-01-06T09:30:00Z", track("TR2", 'Hills, "Live"', 180000, 55, AL1, ["AR1"])),
            item("2024-01-07T23:59:59Z", track("TR3", "Café", 240000, 0, AL2, ["AR3"])),
            item("2024-01-01T00:00:00Z", track("TR1", "Run", 200000, 81, AL1, ["AR1", "AR2"])),
            item("2024-01-08T12:00:00Z", track("TR4", "Tempo", 210000, 40, AL3, ["AR4", "AR2"])),
        ],
        captured=dt.datetime(2024, 1, 10, 12, 0, 0),
    )
    s2 = snapshot(
        "s2.json",
        [
            item("2024-01-05T08:00:00Z", track("TR1", "Run", 200000, 85, AL1, ["AR1", "AR2"])),
            item("2024-02-01T06:00:00Z", track("TR5", "Cool Down", 300000, 30, AL4, ["AR5"])),
        ],
        captured=dt.datetime(2024, 2, 10, 12, 0, 0),
    )
    return frame(spark, [s1, s2])
