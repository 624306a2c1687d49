-- Per credited track artist: distinct songs, playlists and items crediting them.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
),
credits AS (
  SELECT s.playlist_id, i.snapshot_id, i.item_pos, i.item.track.id AS song_id, a.artist.id AS artist_id
  FROM snaps s JOIN items i USING (snapshot_id), UNNEST(i.item.track.artists) AS a(artist)
  WHERE a.artist.id IS NOT NULL
)
SELECT artist_id, count(DISTINCT song_id) AS songs, count(DISTINCT playlist_id) AS playlists,
       count(DISTINCT snapshot_id || '#' || item_pos) AS items
FROM credits GROUP BY artist_id
