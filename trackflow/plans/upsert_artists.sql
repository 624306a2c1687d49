-- Current credited artists: latest credit's name and link, first and last capture.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, s.captured_at, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
),
artists AS (
  SELECT i.snapshot_id, i.captured_at, i.item_pos, CAST(a.pos - 1 AS INTEGER) AS artist_pos,
         a.artist.id AS artist_id, a.artist.name AS artist_name, a.artist.href AS external_url
  FROM items i, UNNEST(i.item.track.artists) WITH ORDINALITY AS a(artist, pos)
  WHERE i.item.track IS NOT NULL AND a.artist.id IS NOT NULL
),
latest AS (
  SELECT * FROM artists
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY captured_at DESC, snapshot_id DESC, item_pos, artist_pos) = 1
),
spans AS (SELECT artist_id, min(captured_at) AS first_seen, max(captured_at) AS last_seen FROM artists GROUP BY artist_id)
SELECT l.artist_id, l.artist_name, l.external_url,
       timezone('UTC', s.first_seen) AS first_seen, timezone('UTC', s.last_seen) AS last_seen
FROM latest l JOIN spans s USING (artist_id)
