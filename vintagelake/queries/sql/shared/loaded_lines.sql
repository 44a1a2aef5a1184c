-- The data lines of the versions that have the right header and no bad line.
-- uses: data_lines
SELECT dataset, is_lookup, file_name, source_file, stamp, fetched_at, fields
FROM data_lines
WHERE names = header
QUALIFY bool_and(good) OVER (PARTITION BY source_file)
