-- uses: setup_layers
WITH offered AS (
    SELECT DISTINCT ON (file_name) file_name, last_modified AT TIME ZONE 'UTC' AS last_modified,
           strlen(body) AS size_bytes, url
    FROM downloads
    WHERE http_status = 200 AND body IS NOT NULL
    ORDER BY file_name, last_modified DESC NULLS LAST, download_id DESC
)
SELECT *, if(file_name IN (SELECT file_name FROM ingest_state), 'updated', 'inserted') AS action FROM offered
UNION ALL
SELECT *, 'kept' FROM setup_layers ANTI JOIN offered USING (file_name)
