-- Each item's added_at parsed into a UTC instant.
WITH snaps AS (
  SELECT * FROM playlist_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY landed_at) = 1
),
items AS (
  SELECT s.snapshot_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.item
  FROM snaps s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos)
),
t AS (
  SELECT snapshot_id, item_pos, item.added_at AS added_at,
         CASE WHEN regexp_full_match(item.added_at,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN try_cast(CASE WHEN regexp_matches(item.added_at, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                 THEN item.added_at ELSE item.added_at || 'Z' END AS TIMESTAMPTZ) END AS ts
  FROM items
)
SELECT snapshot_id, item_pos, added_at, timezone('UTC', ts) AS added_ts FROM t
