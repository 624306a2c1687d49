-- Per credited track artist and capture day: items crediting them and mean popularity.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, s.captured_at, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
),
credits AS (
  SELECT DISTINCT i.snapshot_id, i.item_pos, CAST(timezone('UTC', i.captured_at) AS DATE) AS day,
         i.item.track.popularity AS popularity, a.artist.id AS artist_id
  FROM items i, UNNEST(i.item.track.artists) AS a(artist)
  WHERE a.artist.id IS NOT NULL
)
SELECT artist_id, day, count(*) AS items, avg(popularity) AS avg_popularity
FROM credits GROUP BY artist_id, day
