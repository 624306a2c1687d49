-- Per playlist and week: songs added, removed and retained between the week's first and last capture.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
sets AS (
  SELECT snapshot_id, playlist_id, captured_at,
         CAST(date_trunc('week', timezone('UTC', captured_at)) AS DATE) AS week,
         list_distinct(list_filter([i.track.id FOR i IN items], lambda x: x IS NOT NULL)) AS songs
  FROM snaps WHERE items IS NOT NULL
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY playlist_id, week ORDER BY captured_at, snapshot_id) AS up,
         row_number() OVER (PARTITION BY playlist_id, week ORDER BY captured_at DESC, snapshot_id DESC) AS down,
         count(*) OVER (PARTITION BY playlist_id, week) AS captures
  FROM sets
),
ends AS (
  SELECT f.playlist_id, f.week, f.captures, f.snapshot_id AS first_snapshot_id, l.snapshot_id AS last_snapshot_id,
         f.songs AS first_songs, l.songs AS last_songs
  FROM ranked f JOIN ranked l ON f.playlist_id = l.playlist_id AND f.week = l.week AND f.up = 1 AND l.down = 1
)
SELECT playlist_id, week, captures, first_snapshot_id, last_snapshot_id,
       CAST(len(list_filter(last_songs, lambda s: NOT list_contains(first_songs, s))) AS BIGINT) AS added,
       CAST(len(list_filter(first_songs, lambda s: NOT list_contains(last_songs, s))) AS BIGINT) AS removed,
       CAST(len(list_filter(first_songs, lambda s: list_contains(last_songs, s))) AS BIGINT) AS retained
FROM ends
