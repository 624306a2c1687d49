-- Every playlist compared with every other.
WITH listed AS (
    SELECT playlist_id, captured_at, snapshot_id,
           list_distinct(list_filter(list_transform(items, lambda i: i.track.id), lambda x: x IS NOT NULL)) AS songs
    FROM playlist_snapshots
), latest AS (
    SELECT playlist_id, songs FROM listed WHERE len(songs) > 0
    QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY captured_at DESC, snapshot_id DESC) = 1
), pairs AS (
    SELECT a.playlist_id, b.playlist_id AS other_playlist_id, len(list_intersect(a.songs, b.songs)) AS shared, len(a.songs) + len(b.songs) AS sizes
    FROM latest a JOIN latest b ON a.playlist_id <> b.playlist_id
)
SELECT playlist_id, CAST(row_number() OVER (PARTITION BY playlist_id ORDER BY shared / (sizes - shared) DESC, other_playlist_id) AS INTEGER) AS rank,
       other_playlist_id, shared, shared / (sizes - shared) AS similarity
FROM pairs WHERE shared > 0
QUALIFY rank <= 10
