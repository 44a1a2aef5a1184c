SELECT table_name, source_file, regexp_replace(name, '_\d{8}_\d{6}$', '') AS file_name,
       try_strptime(regexp_extract(name, '_\d{8}_\d{6}$'), '_%Y%m%d_%H%M%S') AS stamp,
       if(stamp IS NULL, NULL,
          dense_rank() OVER (PARTITION BY table_name, file_name ORDER BY stamp NULLS LAST))::INTEGER AS version_no,
       row_count, deliveries, first_landed
FROM (
    SELECT table_name, source_file,
           if(table_name = 'population_snapshots', regexp_replace(source_file, '\.json$', ''), source_file) AS name,
           count(*) AS row_count, count(DISTINCT landed_at) AS deliveries,
           min(landed_at) AT TIME ZONE 'UTC' AS first_landed
    FROM (
        SELECT 'all_data' AS table_name, source_file, landed_at FROM all_data
        UNION ALL SELECT 'current_data', source_file, landed_at FROM current_data
        UNION ALL SELECT 'series_catalog', source_file, landed_at FROM series_catalog
        UNION ALL SELECT 'code_lookups', source_file, landed_at FROM code_lookups
        UNION ALL SELECT 'population_snapshots', source_file, landed_at FROM population_snapshots
    )
    GROUP BY table_name, source_file
)
