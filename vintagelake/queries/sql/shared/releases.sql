-- The valid rows of both observation tables, trimmed and typed.
-- uses: checked_observations
SELECT dataset, trim(series_id, ' ') AS series_id, try_cast(year AS INTEGER) AS year, trim(period, ' ') AS period,
       try_cast(value AS DOUBLE) AS value, trim(footnote_codes, ' ') AS footnote_codes,
       source_file, file_name, stamp, landed_at
FROM checked_observations
WHERE len(broken_rules) = 0
