-- uses: declared_files, setup_layers
SELECT file_type, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes, max(last_modified) AS newest_modified
FROM (SELECT *, regexp_replace(file_name, '\.\d+$', '') AS file_type FROM setup_layers)
ANTI JOIN declared_files USING (file_type)
GROUP BY file_type
