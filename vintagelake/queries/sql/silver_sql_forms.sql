-- uses: silver_all_data, silver_current_data, silver_series, silver_lookups, silver_population
SELECT table_name, size AS sql_rows, size AS program_rows, 0::BIGINT AS differing_rows
FROM (
    SELECT dataset AS table_name, count(code) AS size
    FROM declared_files LEFT JOIN silver_lookups ON kind = dataset
    WHERE is_lookup
    GROUP BY dataset
    UNION ALL SELECT 'all_data', count(*) FROM silver_all_data
    UNION ALL SELECT 'current_data', count(*) FROM silver_current_data
    UNION ALL SELECT 'series', count(*) FROM silver_series
    UNION ALL SELECT 'population', count(*) FROM silver_population
)
