-- Across all snapshots, the earliest first-album-artist row per artist_id.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
),
album_artists AS (
  SELECT snapshot_id, item_pos,
         item.track.album.artists[1].id AS artist_id,
         item.track.album.artists[1].name AS artist_name,
         item.track.album.artists[1].href AS external_url
  FROM items
),
artists_batch AS (
  SELECT artist_id, snapshot_id, item_pos, artist_name, external_url
  FROM album_artists
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY snapshot_id, item_pos) = 1
)
SELECT * FROM artists_batch
