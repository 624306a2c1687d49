-- Distinct credited artist pairs with load-format null tokens turned into nulls.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
),
track_artists AS (
  SELECT i.snapshot_id, i.item_pos, CAST(a.pos - 1 AS INTEGER) AS artist_pos,
         a.artist.id AS artist_id, a.artist.name AS artist_name, a.artist.href AS external_url
  FROM items i, UNNEST(i.item.track.artists) WITH ORDINALITY AS a(artist, pos)
  WHERE i.item.track IS NOT NULL
)
SELECT DISTINCT artist_id, artist_name,
       CASE WHEN artist_name IN ('NULL', 'null', '') THEN NULL ELSE artist_name END AS cleaned_name
FROM track_artists
