-- uses: checked_observations
SELECT landed_at::DATE::TIMESTAMP AS window_start, count(*) AS row_count,
       count(*) FILTER (len(broken_rules) > 0) AS invalid_rows, count(_rescued_data) AS rescued_rows,
       invalid_rows * 100 > row_count AS alert
FROM checked_observations
WHERE dataset = 'all_data'
GROUP BY window_start
