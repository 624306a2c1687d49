-- Whether each batch table holds at least one row.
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
)
SELECT 'songs' AS table_name, count(*) AS observed, count(*) >= 1 AS passed FROM songs_batch
UNION ALL SELECT 'albums', count(*), count(*) >= 1 FROM albums_batch
UNION ALL SELECT 'artists', count(*), count(*) >= 1 FROM artists_batch
