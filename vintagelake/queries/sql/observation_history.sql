-- uses: version_values
SELECT series_id, year, period, (row_number() OVER runs)::INTEGER AS revision_no, value, stamp AS valid_from,
       lead(stamp) OVER runs AS valid_to
FROM (
    SELECT *
    FROM (SELECT series_id, year, period, stamp, max(value) AS value FROM version_values GROUP BY ALL)
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY series_id, year, period ORDER BY stamp)
)
WINDOW runs AS (PARTITION BY series_id, year, period ORDER BY stamp)
