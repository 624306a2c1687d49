-- The first five song rows in playlist order.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
),
songs AS (
  SELECT snapshot_id, item_pos,
         item.track.id AS song_id, item.track.name AS song_name,
         item.track.duration_ms AS duration_ms, item.track.external_urls.web AS url,
         item.track.popularity AS popularity, item.added_at AS song_added,
         item.track.album.id AS album_id, item.track.album.artists[1].id AS artist_id
  FROM items
)
SELECT snapshot_id, item_pos, song_id, song_name
FROM songs ORDER BY snapshot_id, item_pos LIMIT 5
