-- Download attempts, with whether each can be landed and whether it was the first try at its version.
SELECT download_id, file_name, last_modified AT TIME ZONE 'UTC' AS last_modified,
       coalesce(http_status = 200 AND body IS NOT NULL, false)
           AND file_name != '' AND file_name NOT LIKE '.%' AND file_name NOT LIKE '%/%' AS usable,
       download_id = min(download_id) OVER (PARTITION BY file_name, last_modified) AS first_try,
       body
FROM downloads
