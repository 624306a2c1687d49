-- Song references without an album or artist row, for both transforms.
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
SELECT 'batch' AS transform, 'album_id' AS reference,
       CAST(count(*) FILTER (WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM albums_batch WHERE album_id IS NOT NULL)) AS BIGINT) AS missing
FROM songs_batch
UNION ALL
SELECT 'batch', 'artist_id',
       CAST(count(*) FILTER (WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists_batch WHERE artist_id IS NOT NULL)) AS BIGINT)
FROM songs_batch
UNION ALL
SELECT 'snapshot', 'album_id',
       CAST(count(*) FILTER (WHERE s.album_id IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM albums_first a WHERE a.snapshot_id = s.snapshot_id AND a.album_id = s.album_id)) AS BIGINT)
FROM songs_first s
UNION ALL
SELECT 'snapshot', 'artist_id',
       CAST(count(*) FILTER (WHERE s.artist_id IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM artists_first a WHERE a.snapshot_id = s.snapshot_id AND a.artist_id = s.artist_id)) AS BIGINT)
FROM songs_first s
