SELECT file_name, last_modified AT TIME ZONE 'UTC' AS last_modified, size_bytes, url FROM ingest_state
