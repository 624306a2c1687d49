-- Raw-zone files whose name ends exactly with .json.
SELECT path, size_bytes FROM raw_files WHERE ends_with(path, '.json')
