-- Per playlist and song: first and last capture listing it and captures in between.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
),
sets AS (SELECT snapshot_id, playlist_id, captured_at FROM snaps WHERE items IS NOT NULL),
listed AS (
  SELECT DISTINCT s.playlist_id, s.snapshot_id, s.captured_at, i.item.track.id AS song_id
  FROM sets s JOIN items i USING (snapshot_id) WHERE i.item.track.id IS NOT NULL
),
spans AS (
  SELECT playlist_id, song_id, min(captured_at) AS first_seen, max(captured_at) AS last_seen, count(*) AS captures
  FROM listed GROUP BY playlist_id, song_id
)
SELECT sp.playlist_id, sp.song_id, timezone('UTC', sp.first_seen) AS first_seen,
       timezone('UTC', sp.last_seen) AS last_seen, sp.captures,
       (SELECT count(*) FROM sets s WHERE s.playlist_id = sp.playlist_id
          AND s.captured_at BETWEEN sp.first_seen AND sp.last_seen) AS playlist_captures
FROM spans sp
