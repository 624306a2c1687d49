-- Surplus rows per key in the appended per-snapshot outputs.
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
track_artists AS (
  SELECT i.snapshot_id, i.item_pos, CAST(a.pos - 1 AS INTEGER) AS artist_pos,
         a.artist.id AS artist_id, a.artist.name AS artist_name, a.artist.href AS external_url
  FROM items i, UNNEST(i.item.track.artists) WITH ORDINALITY AS a(artist, pos)
  WHERE i.item.track IS NOT NULL
),
songs_first AS (
  SELECT * FROM songs
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, song_id ORDER BY item_pos) = 1
),
albums_first AS (
  SELECT * FROM albums
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, album_id ORDER BY item_pos) = 1
),
artists_first AS (
  SELECT * FROM track_artists
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, artist_id ORDER BY item_pos, artist_pos) = 1
),
c AS (
  SELECT 'songs' AS table_name, count(*) AS rows, count(DISTINCT song_id) + max(CASE WHEN song_id IS NULL THEN 1 ELSE 0 END) AS distinct_keys FROM songs_first
  UNION ALL SELECT 'albums', count(*), count(DISTINCT album_id) + max(CASE WHEN album_id IS NULL THEN 1 ELSE 0 END) FROM albums_first
  UNION ALL SELECT 'artists', count(*), count(DISTINCT artist_id) + max(CASE WHEN artist_id IS NULL THEN 1 ELSE 0 END) FROM artists_first
)
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(coalesce(distinct_keys, 0) AS BIGINT) AS distinct_keys,
       CAST(rows - coalesce(distinct_keys, 0) AS BIGINT) AS surplus, rows = coalesce(distinct_keys, 0) AS passed
FROM c
