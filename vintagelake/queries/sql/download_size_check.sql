-- uses: listing_extract
SELECT *, CASE WHEN listed_bytes IS NULL THEN 'unlisted' WHEN body_bytes < listed_bytes THEN 'short'
               WHEN body_bytes > listed_bytes THEN 'long' ELSE 'complete' END AS status
FROM (
    SELECT download_id, file_name, strlen(body) AS body_bytes,
           (SELECT max(size_bytes) FROM listing_extract AS entry
            WHERE entry.file_name = downloads.file_name
              AND entry.last_modified = downloads.last_modified AT TIME ZONE 'UTC') AS listed_bytes
    FROM downloads
    WHERE http_status = 200 AND body IS NOT NULL
)
