-- One row per distinct snapshot with the number of landed copies.
SELECT snapshot_id, any_value(playlist_id) AS playlist_id,
       timezone('UTC', any_value(captured_at)) AS captured_at,
       timezone('UTC', any_value(landed_at)) AS landed_at, count(*) AS copies
FROM playlist_snapshots GROUP BY snapshot_id
