-- First track artist, first album artist and the number of track artists of each item.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
)
SELECT snapshot_id, item_pos,
       item.track.artists[1].id AS first_track_artist_id,
       item.track.album.artists[1].id AS first_album_artist_id,
       CAST(len(item.track.artists) AS INTEGER) AS artist_count
FROM items
