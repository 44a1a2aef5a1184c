-- uses: checked_observations
SELECT dataset, rule, count(source_file) AS checked_rows,
       count(*) FILTER (list_contains(broken_rules, rule)) AS violations,
       count(DISTINCT source_file) FILTER (list_contains(broken_rules, rule)) AS failing_files
FROM (
    SELECT dataset,
           unnest(['no_rescued_data', 'series_id_format', 'year_format', 'period_format', 'value_numeric']) AS rule
    FROM (VALUES ('all_data'), ('current_data')) AS datasets(dataset)
)
LEFT JOIN checked_observations USING (dataset)
GROUP BY ALL
