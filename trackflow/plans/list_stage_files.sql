-- Files under the albums stage with their UTF-8 byte size.
SELECT path, CAST(strlen(body) AS BIGINT) AS size_bytes, timezone('UTC', modified_at) AS modified_at
FROM staged_files WHERE starts_with(path, 'transformed_data/albums_data/')
