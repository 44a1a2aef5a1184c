-- uses: checked_observations
SELECT dataset, source_file, series_id, year, period, value, broken_rules
FROM checked_observations
WHERE len(broken_rules) > 0
