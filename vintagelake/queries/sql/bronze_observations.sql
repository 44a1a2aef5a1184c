-- uses: loaded_lines
SELECT dataset, fields[1] AS series_id, fields[2] AS year, fields[3] AS period, fields[4] AS value,
       fields[5] AS footnote_codes, source_file
FROM loaded_lines
WHERE dataset IN ('all_data', 'current_data')
