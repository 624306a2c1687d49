-- The ten most popular songs of each playlist's latest capture listing any song.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
),
cand AS (
  SELECT s.playlist_id, s.snapshot_id, s.captured_at FROM snaps s
  WHERE EXISTS (SELECT 1 FROM items i WHERE i.snapshot_id = s.snapshot_id AND i.item.track.id IS NOT NULL)
),
latest AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY captured_at DESC, snapshot_id DESC) = 1
),
songs AS (
  SELECT l.playlist_id, l.snapshot_id, i.item_pos, i.item.track.id AS song_id,
         i.item.track.name AS song_name, i.item.track.popularity AS popularity
  FROM latest l JOIN items i USING (snapshot_id)
  WHERE i.item.track.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.snapshot_id, i.item.track.id ORDER BY i.item_pos) = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY playlist_id ORDER BY popularity DESC NULLS LAST, song_id) AS rn
  FROM songs
)
SELECT playlist_id, snapshot_id, CAST(rn AS INTEGER) AS rank, song_id, song_name, popularity
FROM ranked WHERE rn <= 10
