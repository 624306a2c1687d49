-- Current songs: latest capture's values, first and last capture, captures.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, s.captured_at, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
),
songs AS (
  SELECT snapshot_id, captured_at, item_pos, item.track.id AS song_id, item.track.name AS song_name,
         item.track.duration_ms AS duration_ms, item.track.external_urls.web AS url,
         item.track.popularity AS popularity, item.added_at AS song_added,
         item.track.album.id AS album_id, item.track.album.artists[1].id AS artist_id
  FROM items WHERE item.track.id IS NOT NULL
),
latest AS (
  SELECT * FROM songs
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY captured_at DESC, snapshot_id DESC, item_pos) = 1
),
spans AS (
  SELECT song_id, min(captured_at) AS first_seen, max(captured_at) AS last_seen, count(DISTINCT snapshot_id) AS captures
  FROM songs GROUP BY song_id
)
SELECT l.song_id, l.song_name, l.duration_ms, l.url, l.popularity, l.song_added, l.album_id, l.artist_id,
       timezone('UTC', s.first_seen) AS first_seen, timezone('UTC', s.last_seen) AS last_seen, s.captures
FROM latest l JOIN spans s USING (song_id)
