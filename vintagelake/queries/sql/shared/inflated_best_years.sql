-- Each series' best year when the annual average is added to the quarters.
-- uses: silver_all_data
SELECT DISTINCT ON (series_id) series_id, year, round(sum(value), 6) AS total
FROM silver_all_data
GROUP BY series_id, year
ORDER BY series_id, total DESC, year DESC
