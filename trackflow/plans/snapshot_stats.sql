-- Per distinct snapshot: items, distinct songs, repeats, null tracks, duration and truncation.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
),
st AS (
  SELECT snapshot_id,
         count(DISTINCT item.track.id) AS distinct_songs,
         count(item.track.id) - count(DISTINCT item.track.id) AS repeated,
         count(*) FILTER (WHERE item.track IS NULL) AS null_tracks,
         sum(item.track.duration_ms) AS duration_ms
  FROM items GROUP BY snapshot_id
)
SELECT s.snapshot_id, s.playlist_id, timezone('UTC', s.captured_at) AS captured_at,
       CAST(coalesce(len(s.items), 0) AS BIGINT) AS items,
       s.items IS NULL AS items_null,
       CAST(coalesce(st.distinct_songs, 0) AS BIGINT) AS distinct_songs,
       CAST(coalesce(st.repeated, 0) AS BIGINT) AS repeated,
       CAST(coalesce(st.null_tracks, 0) AS BIGINT) AS null_tracks,
       CAST(coalesce(st.duration_ms, 0) AS BIGINT) AS duration_ms,
       s.total > coalesce(len(s.items), 0) AS truncated
FROM snaps s LEFT JOIN st USING (snapshot_id)
