"""Popularity forecasts: a shared cycle is found, and later values change nothing."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tests.builders import AL1, frame, item, snapshot, track
from trackflow.operators import seasonal
from trackflow.plans import trends
from trackflow.schemas import SNAPSHOT


def test_finds_the_cycle_and_continues_each_wave(spark):
    rng, cycle = random.Random(5), 28 * 1.05**25
    waves = {f"s{i}": (rng.uniform(20, 80), rng.uniform(0, 15), rng.uniform(0, 6)) for i in range(60)}

    def value(song, age):
        level, height, shift = waves[song]
        return level + height * math.cos(2 * math.pi * age / cycle + shift)

    rows = [(s, age, value(s, age)) for s in waves for age in rng.sample(range(300), 40)]
    series = spark.createDataFrame(rows, "song string, age int, value double")
    found = seasonal.common_cycle(series, "song", "age", "value")
    assert found == cycle
    sums = series.groupBy("song").agg(*seasonal.wave_sums(F.col("age"), F.col("value"), F.lit(found)))
    for row in seasonal.fitted(sums).select("song", seasonal.mean_ahead(found, 28).alias("mean")).collect():
        assert abs(row["mean"] - sum(value(row.song, -d) for d in range(1, 29)) / 28) < 1


def _captures(spark, later):
    """Two songs by day; ``later`` is the popularity in the last four weeks.  One is seen once, one only then."""
    first = dt.datetime(2024, 1, 1, 12)
    snaps = []
    for day in range(0, 120, 3):
        popularity = later if day > 117 - 28 else 40 + day % 7
        songs = [("A", popularity)] + [("B", 70)] * (day == 30) + [("new", later)] * (day == 111)
        items = [item("2024-01-01T00:00:00Z", track(s, s, 1, p, AL1, ["AR1"])) for s, p in songs]
        snaps.append(snapshot(f"{day:03}.json", items, captured=first + dt.timedelta(days=day)))
    return frame(spark, snaps)


def _forecast(spark, snaps, folder):
    snaps.write.parquet(str(folder / "playlist_snapshots.parquet"))
    return {r.song_id: r for r in trends.popularity_forecast(spark, str(folder)).collect()}


def test_later_values_change_no_forecast(spark, tmp_path):
    low, high = (_forecast(spark, _captures(spark, p), tmp_path / str(p)) for p in (10, 90))
    assert set(low) == set(high) == {"A", "B"}
    assert (low["A"].actual, high["A"].actual, low["B"].actual) == (10, 90, None)
    for song in low:
        assert low[song].predicted == high[song].predicted and 0 <= low[song].predicted <= 100
    assert low["B"].last_popularity == 70 and abs(low["B"].predicted - 70) < 10


def test_no_captures(spark, tmp_path):
    assert _forecast(spark, spark.createDataFrame([], SNAPSHOT), tmp_path) == {}
