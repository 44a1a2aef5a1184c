-- uses: silver_series
SELECT *
FROM (
    SELECT series_id, unnest(['seasonal', 'sector_code', 'class_code', 'measure_code', 'duration_code']) AS field,
           unnest([series_id[3], series_id[4:7], series_id[8], series_id[9:10], series_id[11]]) AS decoded,
           unnest([seasonal, sector_code, class_code, measure_code, duration_code]) AS "stored"
    FROM silver_series
)
WHERE "stored" IS DISTINCT FROM decoded
