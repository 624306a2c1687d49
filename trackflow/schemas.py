"""Declared schemas for every dataset the pipeline reads or writes.

The nested snapshot schema is declared once so that readers never infer types
(inference costs a full pass and silently changes types between files).
"""

from __future__ import annotations

from pyspark.sql import types as T

ARTIST = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("href", T.StringType()),
    ]
)

LINKS = T.StructType([T.StructField("web", T.StringType())])

ALBUM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("total_tracks", T.LongType()),
        T.StructField("external_urls", LINKS),
        T.StructField("artists", T.ArrayType(ARTIST)),
    ]
)

TRACK = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("external_urls", LINKS),
        T.StructField("artists", T.ArrayType(ARTIST)),
        T.StructField("album", ALBUM),
    ]
)

ITEM = T.StructType(
    [
        T.StructField("added_at", T.StringType()),
        T.StructField("track", TRACK),
    ]
)

ITEMS = T.ArrayType(ITEM)

# One captured snapshot of one playlist, as landed by the capture service.
SNAPSHOT = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("playlist_id", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("href", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("items", ITEMS),
    ]
)

# Snapshots with each item narrowed to its added_at and track id: enough to
# tell null tracks apart without reading the rest of the track.
SNAPSHOT_ITEM_HEADS = T.StructType(
    [f for f in SNAPSHOT.fields if f.name != "items"]
    + [
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("added_at", T.StringType()),
                        T.StructField("track", T.StructType([T.StructField("id", T.StringType())])),
                    ]
                )
            ),
        )
    ]
)

# Snapshots with each track narrowed to its id and duration (per-snapshot stats).
SNAPSHOT_TRACK_STATS = T.StructType(
    [f for f in SNAPSHOT.fields if f.name != "items"]
    + [
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "track",
                            T.StructType(
                                [T.StructField("id", T.StringType()), T.StructField("duration_ms", T.LongType())]
                            ),
                        )
                    ]
                )
            ),
        )
    ]
)

# The playlist-items document of the web API, as found in raw-zone files.
# Unknown fields are ignored by the JSON reader.
RAW_DOCUMENT = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("href", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("items", ITEMS),
    ]
)

PLAYLIST = T.StructType(
    [
        T.StructField("playlist_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("owner_id", T.StringType()),
        T.StructField("playlist_url", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("followers", T.LongType()),
        T.StructField("is_public", T.BooleanType()),
    ]
)

# A file of a storage zone: what `binaryFile` listing plus decoding yields.
STORED_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Warehouse tables: column order matters because CSV loads are positional.
SONG_COLUMNS = [
    ("song_id", T.StringType()),
    ("song_name", T.StringType()),
    ("duration_ms", T.LongType()),
    ("url", T.StringType()),
    ("popularity", T.LongType()),
    ("song_added", T.StringType()),
    ("album_id", T.StringType()),
    ("artist_id", T.StringType()),
]
ALBUM_COLUMNS = [
    ("album_id", T.StringType()),
    ("name", T.StringType()),
    ("release_date", T.StringType()),
    ("total_tracks", T.LongType()),
    ("url", T.StringType()),
]
ARTIST_COLUMNS = [
    ("artist_id", T.StringType()),
    ("artist_name", T.StringType()),
    ("external_url", T.StringType()),
]


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in columns])


SONGS_TABLE = struct_of(SONG_COLUMNS)
ALBUMS_TABLE = struct_of(ALBUM_COLUMNS)
ARTISTS_TABLE = struct_of(ARTIST_COLUMNS)

# Entity name -> (warehouse table, columns, key, required columns in check order).
ENTITIES = {
    "songs": ("song", SONG_COLUMNS, "song_id", ["song_id", "song_name", "album_id", "artist_id"]),
    "albums": ("albums", ALBUM_COLUMNS, "album_id", ["album_id", "name", "release_date"]),
    "artists": ("artists", ARTIST_COLUMNS, "artist_id", ["artist_id", "artist_name"]),
}
