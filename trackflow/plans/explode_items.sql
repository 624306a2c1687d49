-- One row per item of every distinct snapshot.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
)
SELECT snapshot_id, item_pos, item.added_at AS added_at,
       item.track IS NULL AS track_is_null, item.track.id AS song_id
FROM items
