-- uses: loaded_lines
SELECT fields[1] AS series_id, fields[2] AS sector_code, fields[3] AS class_code, fields[4] AS measure_code,
       fields[5] AS duration_code, fields[6] AS seasonal, fields[7] AS base_year, fields[8] AS footnote_codes,
       fields[9] AS begin_year, fields[10] AS begin_period, fields[11] AS end_year, fields[12] AS end_period,
       source_file
FROM loaded_lines
WHERE dataset = 'series'
