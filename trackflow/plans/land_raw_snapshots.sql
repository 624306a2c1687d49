-- One landed document per distinct snapshot, with its item count.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
)
SELECT snapshot_id, playlist_id, timezone('UTC', captured_at) AS captured_at,
       CAST(len(items) AS BIGINT) AS item_count
FROM snaps
