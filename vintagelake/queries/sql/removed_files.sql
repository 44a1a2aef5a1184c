-- uses: listed_files, setup_layers
SELECT file_name, last_modified, url,
       (SELECT max(fetched_at) AT TIME ZONE 'UTC' FROM listing_extract AS entry JOIN listing_pages USING (listing_id)
        WHERE entry.file_name = state.file_name) AS last_listed_at
FROM setup_layers AS state
WHERE file_name NOT IN (SELECT file_name FROM listed_files)
