-- uses: file_change_status, usable_downloads
SELECT file_name, CASE WHEN first_id IS NOT NULL THEN 1 WHEN last_id IS NOT NULL THEN 2 END AS landed_in_run,
       coalesce(first_id, last_id) AS download_id,
       if(last_id IS NULL, stored_modified, last_modified) AS state_modified
FROM file_change_status
LEFT JOIN (
    SELECT file_name, last_modified, max(download_id) FILTER (first_try) AS first_id, max(download_id) AS last_id
    FROM usable_downloads
    WHERE usable
    GROUP BY ALL
) USING (file_name, last_modified)
WHERE status != 'unchanged'
