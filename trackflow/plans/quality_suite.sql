-- Nine check rows over the batch songs, albums and artists tables.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
),
songs AS (
  SELECT snapshot_id, item_pos,
         item.track.id AS song_id, item.track.name AS song_name,
         item.track.duration_ms AS duration_ms, item.track.external_urls.web AS url,
         item.track.popularity AS popularity, item.added_at AS song_added,
         item.track.album.id AS album_id, item.track.album.artists[1].id AS artist_id
  FROM items
),
albums AS (
  SELECT snapshot_id, item_pos,
         item.track.album.id AS album_id, item.track.album.name AS name,
         item.track.album.release_date AS release_date,
         item.track.album.total_tracks AS total_tracks,
         item.track.album.external_urls.web AS url
  FROM items
),
album_artists AS (
  SELECT snapshot_id, item_pos,
         item.track.album.artists[1].id AS artist_id,
         item.track.album.artists[1].name AS artist_name,
         item.track.album.artists[1].href AS external_url
  FROM items
),
songs_batch AS (
  SELECT song_id, snapshot_id, item_pos, song_name, duration_ms, url, popularity, song_added, album_id, artist_id
  FROM songs
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY snapshot_id, item_pos) = 1
),
albums_batch AS (
  SELECT album_id, snapshot_id, item_pos, name, release_date, total_tracks, url
  FROM albums
  QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY snapshot_id, item_pos) = 1
),
artists_batch AS (
  SELECT artist_id, snapshot_id, item_pos, artist_name, external_url
  FROM album_artists
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY snapshot_id, item_pos) = 1
),
m AS (
  SELECT 'songs' AS t, count(*) AS n,
         [count(*) FILTER (WHERE song_id IS NULL), count(*) FILTER (WHERE song_name IS NULL),
          count(*) FILTER (WHERE album_id IS NULL), count(*) FILTER (WHERE artist_id IS NULL)] AS nulls,
         ['song_id', 'song_name', 'album_id', 'artist_id'] AS cols, 'song_id' AS k,
         count(DISTINCT song_id) + coalesce(max(CASE WHEN song_id IS NULL THEN 1 ELSE 0 END), 0) AS d
  FROM songs_batch
  UNION ALL
  SELECT 'albums', count(*),
         [count(*) FILTER (WHERE album_id IS NULL), count(*) FILTER (WHERE name IS NULL),
          count(*) FILTER (WHERE release_date IS NULL)],
         ['album_id', 'name', 'release_date'], 'album_id',
         count(DISTINCT album_id) + coalesce(max(CASE WHEN album_id IS NULL THEN 1 ELSE 0 END), 0)
  FROM albums_batch
  UNION ALL
  SELECT 'artists', count(*),
         [count(*) FILTER (WHERE artist_id IS NULL), count(*) FILTER (WHERE artist_name IS NULL)],
         ['artist_id', 'artist_name'], 'artist_id',
         count(DISTINCT artist_id) + coalesce(max(CASE WHEN artist_id IS NULL THEN 1 ELSE 0 END), 0)
  FROM artists_batch
),
f AS (
  SELECT *, list_position(list_transform(nulls, lambda x: x > 0), true) AS first FROM m
)
SELECT t AS table_name, 'row_count' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
       CAST(n AS BIGINT) AS observed, n >= 1 AS passed FROM f
UNION ALL
SELECT t, 'nulls', cols[first], CAST(coalesce(nulls[first], 0) AS BIGINT), first IS NULL FROM f
UNION ALL
SELECT t, 'duplicates', k, CAST(n - d AS BIGINT), n - d = 0 FROM f
