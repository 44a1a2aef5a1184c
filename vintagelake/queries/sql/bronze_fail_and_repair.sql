-- uses: header_check, bronze_positional
SELECT source_file, bad_lines AS removed_lines, if(bad_lines > 0, 0, NULL)::BIGINT AS rows_before_repair,
       line_count - bad_lines AS row_count
FROM bronze_positional JOIN header_check USING (source_file, dataset)
WHERE dataset = 'all_data' AND passed
