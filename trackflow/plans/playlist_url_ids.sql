-- The text after the last slash of each registered playlist link.
SELECT playlist_id, playlist_url, string_split(playlist_url, '/')[-1] AS url_id FROM playlists
