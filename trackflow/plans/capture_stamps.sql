-- File-name-safe capture stamp and UTC capture date per snapshot.
SELECT DISTINCT snapshot_id, timezone('UTC', captured_at) AS captured_at,
       strftime(timezone('UTC', captured_at), '%Y%m%dT%H%M%S%f') AS stamp,
       CAST(timezone('UTC', captured_at) AS DATE) AS run_date
FROM playlist_snapshots
