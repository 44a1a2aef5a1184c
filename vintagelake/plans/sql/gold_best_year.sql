-- Each series' year with the highest sum of quarters (the later one on ties), with its id decoded.
WITH sums AS (
    SELECT series_id, year, round(sum(value), 6) AS total
    FROM silver_all_data
    WHERE period != 'Q05'
    GROUP BY ALL
),
peaks AS (
    SELECT series_id, max(struct(total, year)) AS peak,
           substr(series_id, 3, 1) AS seasonal_code, substr(series_id, 4, 4) AS sector_code,
           substr(series_id, 8, 1) AS class_code, substr(series_id, 9, 2) AS measure_code,
           substr(series_id, 11, 1) AS duration_code
    FROM sums
    GROUP BY series_id
)
SELECT series_id, 'PR' AS survey_code,
       seasonal_code AS season_code, sector_code, class_code, measure_code, duration_code,
       'Major Sector Productivity and Costs Index' AS survey_abbreviation,
       seasonal_text, sector_name, class_text, measure_text, duration_text,
       peak.year, peak.total
FROM peaks
LEFT JOIN silver_seasonal USING (seasonal_code)
LEFT JOIN silver_sector USING (sector_code)
LEFT JOIN silver_class USING (class_code)
LEFT JOIN silver_measure USING (measure_code)
LEFT JOIN silver_duration USING (duration_code)
