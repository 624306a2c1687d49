-- Songs added and removed between consecutive captures of each playlist.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
),
ordered AS (
  SELECT snapshot_id, playlist_id,
         lag(snapshot_id) OVER (PARTITION BY playlist_id ORDER BY captured_at, snapshot_id) AS prev
  FROM snaps WHERE items IS NOT NULL
),
songs AS (SELECT DISTINCT snapshot_id, item.track.id AS song_id FROM items WHERE item.track.id IS NOT NULL)
SELECT o.playlist_id, o.snapshot_id, o.prev AS previous_snapshot_id, c.song_id, 'added' AS change
FROM ordered o JOIN songs c ON c.snapshot_id = o.snapshot_id
WHERE o.prev IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM songs p WHERE p.snapshot_id = o.prev AND p.song_id = c.song_id)
UNION ALL
SELECT o.playlist_id, o.snapshot_id, o.prev, p.song_id, 'removed'
FROM ordered o JOIN songs p ON p.snapshot_id = o.prev
WHERE NOT EXISTS (SELECT 1 FROM songs c WHERE c.snapshot_id = o.snapshot_id AND c.song_id = p.song_id)
