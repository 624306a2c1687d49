-- Each distinct snapshot with its registered playlist's details.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
)
SELECT s.snapshot_id, s.playlist_id, timezone('UTC', s.captured_at) AS captured_at,
       CAST(coalesce(len(s.items), 0) AS BIGINT) AS item_count,
       p.name, p.owner_id, p.followers, p.is_public
FROM snaps s LEFT JOIN playlists p ON p.playlist_id = s.playlist_id
