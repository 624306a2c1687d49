-- The release-date column converted only when every non-null value parses.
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
verdict AS (
  SELECT count(*) FILTER (WHERE release_date IS NOT NULL AND release_day IS NULL) = 0 AS converted FROM parsed
)
SELECT album_id,
       CASE WHEN v.converted THEN strftime(release_day, '%Y-%m-%d') ELSE release_date END AS release_value,
       v.converted
FROM parsed, verdict v
