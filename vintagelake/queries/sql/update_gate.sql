-- uses: checked_observations
SELECT source_file, count(*) AS row_count, count(*) FILTER (len(broken_rules) > 0) AS bad_rows,
       list_sort(list_distinct(flatten(list(broken_rules)))) AS broken_rules,
       if(bad_rows = 0, row_count, 0) AS published_rows
FROM checked_observations
WHERE dataset = 'all_data'
GROUP BY source_file
