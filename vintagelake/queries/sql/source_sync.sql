-- uses: file_change_status, usable_downloads
SELECT file_name, coalesce(result, 'unlisted') AS outcome,
       if(result = 'landed', file_name || '/' || file_name || strftime(run.last_modified, '_%Y%m%d_%H%M%S'), NULL)
           AS landed_path,
       if(result = 'landed', run.last_modified, state.last_modified) AS last_modified,
       if(result = 'landed', run.size_bytes, state.size_bytes) AS size_bytes,
       if(result = 'landed', run.url, state.url) AS url
FROM (
    SELECT *, CASE WHEN status = 'unchanged' THEN status WHEN available THEN 'landed' ELSE 'failed' END AS result
    FROM file_change_status
    LEFT JOIN (SELECT file_name, last_modified, bool_or(usable) AS available FROM usable_downloads GROUP BY ALL)
        USING (file_name, last_modified)
) AS run
FULL JOIN setup_layers AS state USING (file_name)
