-- Per album column: type and non-null count, before and after date parsing.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
),
albums AS (
  SELECT snapshot_id, item_pos,
         item.track.album.id AS album_id, item.track.album.name AS name,
         item.track.album.release_date AS release_date,
         item.track.album.total_tracks AS total_tracks,
         item.track.album.external_urls.web AS url
  FROM items
),
albums_batch AS (
  SELECT album_id, snapshot_id, item_pos, name, release_date, total_tracks, url
  FROM albums
  QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY snapshot_id, item_pos) = 1
),
parsed AS (
  SELECT *, CASE WHEN year(d) >= 1 THEN d END AS release_day
  FROM (SELECT *, CASE
    WHEN regexp_full_match(release_date, '[0-9]{4}') THEN try_cast(release_date || '-01-01' AS DATE)
    WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}') THEN try_cast(release_date || '-01' AS DATE)
    WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(release_date AS DATE)
  END AS d FROM albums_batch)
),
c AS (
  SELECT count(*) AS n, count(album_id) AS a, count(name) AS b, count(release_date) AS r,
         count(release_day) AS rd, count(total_tracks) AS t, count(url) AS u
  FROM parsed
)
SELECT stage, CAST(position AS INTEGER) AS position, column_name, data_type, non_null, rows FROM (
  SELECT 'raw' AS stage, 1 AS position, 'album_id' AS column_name, 'STRING' AS data_type, a AS non_null, n AS rows FROM c
  UNION ALL SELECT 'raw', 2, 'name', 'STRING', b, n FROM c
  UNION ALL SELECT 'raw', 3, 'release_date', 'STRING', r, n FROM c
  UNION ALL SELECT 'raw', 4, 'total_tracks', 'BIGINT', t, n FROM c
  UNION ALL SELECT 'raw', 5, 'url', 'STRING', u, n FROM c
  UNION ALL SELECT 'parsed', 1, 'album_id', 'STRING', a, n FROM c
  UNION ALL SELECT 'parsed', 2, 'name', 'STRING', b, n FROM c
  UNION ALL SELECT 'parsed', 3, 'release_date', 'DATE', rd, n FROM c
  UNION ALL SELECT 'parsed', 4, 'total_tracks', 'BIGINT', t, n FROM c
  UNION ALL SELECT 'parsed', 5, 'url', 'STRING', u, n FROM c
)
