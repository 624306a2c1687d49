-- Per registered playlist: captures, first and last capture, mean items, distinct songs.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
),
caps AS (
  SELECT playlist_id, count(*) AS captures, min(captured_at) AS first_capture,
         max(captured_at) AS last_capture, avg(coalesce(len(items), 0)) AS avg_items
  FROM snaps GROUP BY playlist_id
),
songs AS (
  SELECT s.playlist_id, count(DISTINCT i.item.track.id) AS songs
  FROM snaps s JOIN items i USING (snapshot_id) GROUP BY s.playlist_id
)
SELECT p.playlist_id, p.followers, CAST(coalesce(c.captures, 0) AS BIGINT) AS captures,
       timezone('UTC', c.first_capture) AS first_capture, timezone('UTC', c.last_capture) AS last_capture,
       c.avg_items, CAST(coalesce(g.songs, 0) AS BIGINT) AS songs
FROM playlists p LEFT JOIN caps c USING (playlist_id) LEFT JOIN songs g USING (playlist_id)
