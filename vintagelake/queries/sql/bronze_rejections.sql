-- uses: header_check, bronze_positional
WITH faults AS (
    SELECT source_file, 'header_matches' AS name FROM header_check WHERE NOT passed
    UNION
    SELECT source_file, unnest([
        if(len(fields) = len(header), NULL, 'no_rescued_data'),
        if(regexp_full_match(trim(fields[1], ' '), first_field), NULL,
           if(is_lookup, dataset || '_code_format', 'series_id_format')),
        if(dataset != 'series' OR trim(fields[4], ' ') ~ '^\d\d$', NULL, 'measure_code_format'),
        if(dataset NOT LIKE '%data' OR trim(fields[2], ' ') ~ '^\d{4}$', NULL, 'year_format'),
        if(dataset NOT LIKE '%data' OR trim(fields[3], ' ') ~ '^Q0[1-5]$', NULL, 'period_format'),
        if(dataset NOT LIKE '%data' OR (trim(fields[4], ' ') ~ '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
           AND isfinite(try_cast(fields[4] AS DOUBLE))), NULL, 'value_numeric')])
    FROM data_lines
)
SELECT dataset, source_file, list(name ORDER BY name) AS broken_rules, line_count, bad_lines, expected, actual
FROM faults JOIN header_check USING (source_file) JOIN bronze_positional USING (source_file, dataset)
WHERE name IS NOT NULL
GROUP BY ALL
