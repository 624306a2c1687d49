-- Per song and capture day: observations and popularity mean, minimum and maximum.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
)
SELECT i.item.track.id AS song_id, CAST(timezone('UTC', s.captured_at) AS DATE) AS day,
       count(*) AS observations, avg(i.item.track.popularity) AS avg_popularity,
       min(i.item.track.popularity) AS min_popularity, max(i.item.track.popularity) AS max_popularity
FROM snaps s JOIN items i USING (snapshot_id)
WHERE i.item.track.id IS NOT NULL AND i.item.track.popularity IS NOT NULL
GROUP BY 1, 2
