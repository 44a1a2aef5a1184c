-- uses: stream_best_year
WITH earlier AS (
    SELECT DISTINCT ON (series_id, year, period) series_id, year, value
    FROM releases
    WHERE dataset = 'all_data' AND period < 'Q05' AND landed_at < '2025-12-01'
    ORDER BY series_id, year, period, stamp DESC NULLS LAST, value DESC
),
first_build AS (
    SELECT DISTINCT ON (series_id) series_id, year AS previous_year, round(sum(value), 6) AS previous_total
    FROM earlier
    GROUP BY series_id, year
    ORDER BY series_id, previous_total DESC, year DESC
)
SELECT series_id, year, total, previous_year, previous_total,
       series_id IN (SELECT series_id FROM releases WHERE dataset = 'all_data' AND landed_at >= '2025-12-01') AS touched
FROM stream_best_year LEFT JOIN first_build USING (series_id)
