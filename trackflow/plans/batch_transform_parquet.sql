-- Rows and null keys of the batch songs, albums and artists datasets.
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
)
SELECT 'songs' AS entity, count(DISTINCT song_id) + max(CASE WHEN song_id IS NULL THEN 1 ELSE 0 END) AS rows,
       CAST(max(CASE WHEN song_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_keys FROM songs
UNION ALL
SELECT 'albums', count(DISTINCT album_id) + max(CASE WHEN album_id IS NULL THEN 1 ELSE 0 END),
       CAST(max(CASE WHEN album_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM albums
UNION ALL
SELECT 'artists', count(DISTINCT artist_id) + max(CASE WHEN artist_id IS NULL THEN 1 ELSE 0 END),
       CAST(max(CASE WHEN artist_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM album_artists
