-- uses: silver_all_data, silver_current_data
SELECT series_id, year, period,
       CASE WHEN recent.value IS NULL THEN 'only_all' WHEN history.value IS NULL THEN 'only_current' ELSE 'differs' END
           AS status,
       recent.value AS current_value, history.value AS all_value
FROM silver_current_data AS recent
FULL JOIN silver_all_data AS history USING (series_id, year, period)
JOIN (SELECT series_id, min(year) AS first_year FROM silver_current_data GROUP BY series_id) USING (series_id)
WHERE year >= first_year AND recent.value IS DISTINCT FROM history.value
