-- uses: listed_files, setup_layers
WITH sighted AS (
    SELECT file_name, last_modified, min(fetched_at) AT TIME ZONE 'UTC' AS first_listed_at,
           max(fetched_at) AT TIME ZONE 'UTC' AS last_listed_at
    FROM listing_extract JOIN listing_pages USING (listing_id)
    GROUP BY file_name, last_modified
)
SELECT sighted.*, count(download_id) AS attempts,
       if(bool_or(listed.last_modified = sighted.last_modified), 'pending', 'lost') AS status
FROM sighted
LEFT JOIN listed_files AS listed USING (file_name)
LEFT JOIN setup_layers AS state USING (file_name)
LEFT JOIN downloads ON downloads.file_name = sighted.file_name
    AND downloads.last_modified AT TIME ZONE 'UTC' = sighted.last_modified
WHERE state.last_modified IS NULL OR state.last_modified < sighted.last_modified
GROUP BY ALL
HAVING count(body) FILTER (http_status = 200) = 0
