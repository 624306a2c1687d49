-- The most recently modified raw JSON file under the raw prefix; ties to the smallest path.
SELECT path, timezone('UTC', modified_at) AS modified_at, size_bytes FROM raw_files
WHERE starts_with(path, 'raw_data/to_processed/') AND ends_with(path, '.json')
ORDER BY modified_at DESC, path LIMIT 1
