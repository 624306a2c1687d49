-- Values at fixed nested paths of each item.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
)
SELECT snapshot_id, item_pos,
       item.track.external_urls.web AS song_url,
       item.track.album.external_urls.web AS album_url,
       item.track.album.name AS album_name
FROM items
