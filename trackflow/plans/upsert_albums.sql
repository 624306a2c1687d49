-- Current albums: latest capture's values, first and last capture.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, s.captured_at, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
),
albums AS (
  SELECT snapshot_id, captured_at, item_pos, item.track.album.id AS album_id, item.track.album.name AS name,
         item.track.album.release_date AS release_date, item.track.album.total_tracks AS total_tracks,
         item.track.album.external_urls.web AS url
  FROM items WHERE item.track.album.id IS NOT NULL
),
latest AS (
  SELECT * FROM albums
  QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY captured_at DESC, snapshot_id DESC, item_pos) = 1
),
spans AS (SELECT album_id, min(captured_at) AS first_seen, max(captured_at) AS last_seen FROM albums GROUP BY album_id)
SELECT l.album_id, l.name, l.release_date, l.total_tracks, l.url,
       timezone('UTC', s.first_seen) AS first_seen, timezone('UTC', s.last_seen) AS last_seen
FROM latest l JOIN spans s USING (album_id)
