-- Per capture day: distinct snapshots, late landings (over an hour) and landing delay in seconds.
WITH heads AS (SELECT DISTINCT snapshot_id, captured_at, landed_at FROM playlist_snapshots)
SELECT CAST(timezone('UTC', captured_at) AS DATE) AS day,
       count(*) AS snapshots,
       CAST(count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(captured_at) > 3600000000) AS BIGINT) AS late,
       CAST(avg((epoch_us(landed_at) - epoch_us(captured_at)) / 1000000.0) AS DOUBLE) AS avg_delay_seconds,
       CAST(max((epoch_us(landed_at) - epoch_us(captured_at)) / 1000000.0) AS DOUBLE) AS max_delay_seconds
FROM heads GROUP BY 1
