-- uses: data_lines
SELECT source_file, dataset, count(line) AS line_count, count(*) FILTER (NOT good) AS bad_lines,
       if(bad_lines = 0, line_count, 0) AS loaded_rows
FROM file_versions LEFT JOIN data_lines USING (source_file, dataset)
GROUP BY source_file, dataset
