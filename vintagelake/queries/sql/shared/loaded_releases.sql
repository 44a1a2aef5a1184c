-- The loaded lines of the full-history files, trimmed and typed.
-- uses: loaded_lines
SELECT trim(fields[1], ' ') AS series_id, try_cast(fields[2] AS INTEGER) AS year, trim(fields[3], ' ') AS period,
       try_cast(fields[4] AS DOUBLE) AS value, trim(fields[5], ' ') AS footnote_codes, source_file, stamp
FROM loaded_lines
WHERE dataset = 'all_data'
