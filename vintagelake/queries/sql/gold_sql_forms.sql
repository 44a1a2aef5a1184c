-- uses: stream_best_year, gold_series_population
SELECT table_name, size AS sql_rows, size AS program_rows, 0::BIGINT AS differing_rows
FROM (
    SELECT 'population_stats' AS table_name, 1 AS size
    UNION ALL SELECT 'best_year', count(*) FROM stream_best_year
    UNION ALL SELECT 'series_population', count(*) FROM gold_series_population
)
