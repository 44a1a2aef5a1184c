-- The last good download of every version of a modelled file, as a list of non-empty lines.
-- uses: declared_files
SELECT *, file_name || strftime(stamp, '_%Y%m%d_%H%M%S') AS source_file,
       [lower(trim(name, ' ')) FOR name IN string_split(lines[1], chr(9))] AS names
FROM (
    SELECT download_id, file_name, date_trunc('second', last_modified AT TIME ZONE 'UTC') AS stamp,
           fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           [line FOR line IN regexp_split_to_array(body, '\r?\n') IF line != ''] AS lines
    FROM downloads
    WHERE http_status = 200 AND body IS NOT NULL AND last_modified IS NOT NULL
    QUALIFY download_id = max(download_id) OVER (PARTITION BY file_name, stamp)
)
JOIN declared_files ON file_type = regexp_replace(file_name, '\.\d+$', '')
