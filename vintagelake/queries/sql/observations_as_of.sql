-- uses: version_values
SELECT DISTINCT ON (series_id, year, period) series_id, year, period, value, stamp
FROM version_values
WHERE stamp < '2024-07-01'
ORDER BY series_id, year, period, stamp DESC, value DESC
