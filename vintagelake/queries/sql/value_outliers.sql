-- uses: silver_all_data
SELECT series_id, year, period, value, median_value,
       round(median(distance) OVER (PARTITION BY series_id), 6) AS median_distance
FROM (
    SELECT *, round(median(value) OVER own, 6) AS median_value, round(abs(value - median_value), 6) AS distance
    FROM silver_all_data
    WHERE period < 'Q05'
    WINDOW own AS (PARTITION BY series_id)
    QUALIFY count(*) OVER own >= 12
)
QUALIFY median_distance > 0 AND distance > round(10 * median_distance, 6)
