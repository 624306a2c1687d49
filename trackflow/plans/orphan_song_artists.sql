-- Per-snapshot songs whose artist has no row in the same snapshot's artists output.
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
artists_first AS (
  SELECT * FROM track_artists
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, artist_id ORDER BY item_pos, artist_pos) = 1
)
SELECT s.snapshot_id, s.song_id, s.artist_id
FROM songs_first s
WHERE s.artist_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM artists_first a
                  WHERE a.snapshot_id = s.snapshot_id AND a.artist_id = s.artist_id)
