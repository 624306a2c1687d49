-- Every playlist's songs at every month's start, compared month by month.
WITH sets AS (
    SELECT playlist_id, snapshot_id, timezone('UTC', captured_at) AS captured,
           list_distinct(list_filter(list_transform(items, lambda i: i.track.id), lambda x: x IS NOT NULL)) AS songs
    FROM playlist_snapshots WHERE items IS NOT NULL
), starts AS (
    SELECT unnest(generate_series(date_trunc('month', min(captured)), date_trunc('month', max(captured)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS start
    FROM sets
), states AS (
    SELECT playlist_id, start, songs FROM sets JOIN starts ON captured < start
    QUALIFY row_number() OVER (PARTITION BY playlist_id, start ORDER BY captured DESC, snapshot_id DESC) = 1
), months AS (
    SELECT a.start, a.songs AS before, b.songs AS after
    FROM states a JOIN states b ON a.playlist_id = b.playlist_id AND b.start = a.start + INTERVAL 1 MONTH
), held AS (
    SELECT start, unnest(after) AS song_id, 1 AS after, 0 AS before FROM months
    UNION ALL SELECT start, unnest(before), 0, 1 FROM months
), gains AS (
    SELECT start, song_id, CAST(sum(after) - sum(before) AS BIGINT) AS gain, CAST(sum(after) AS BIGINT) AS playlists FROM held GROUP BY ALL
), names AS (
    SELECT u.item.track.id AS song_id, u.item.track.name AS song_name
    FROM playlist_snapshots s, UNNEST(s.items) WITH ORDINALITY AS u(item, pos) WHERE u.item.track.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY captured_at DESC, snapshot_id DESC, pos) = 1
)
SELECT CAST(start AS DATE) AS month, CAST(row_number() OVER (PARTITION BY start ORDER BY gain DESC, playlists DESC, song_id) AS INTEGER) AS rank,
       song_id, song_name, gain, playlists
FROM gains JOIN names USING (song_id) WHERE gain > 0
QUALIFY rank <= 20
