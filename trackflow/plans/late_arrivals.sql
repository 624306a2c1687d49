-- Snapshots landed over an hour after capture and how many newer captures landed before them.
WITH heads AS (SELECT DISTINCT snapshot_id, playlist_id, captured_at, landed_at FROM playlist_snapshots)
SELECT s.snapshot_id, s.playlist_id, timezone('UTC', s.captured_at) AS captured_at,
       timezone('UTC', s.landed_at) AS landed_at,
       CAST(floor((epoch_us(s.landed_at) - epoch_us(s.captured_at)) / 1000000) AS BIGINT) AS delay_seconds,
       (SELECT count(*) FROM heads t
        WHERE t.playlist_id = s.playlist_id AND t.captured_at > s.captured_at AND t.landed_at < s.landed_at) AS overtaken
FROM heads s
WHERE epoch_us(s.landed_at) - epoch_us(s.captured_at) > 3600000000
