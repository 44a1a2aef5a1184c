-- uses: full_refresh, loaded_documents
WITH delimited AS (
    SELECT dataset, count(fields) AS lines,
           count(DISTINCT [trim(field, ' ') FOR field IN fields[:if(dataset LIKE '%data', 3, 1)]]) AS keys
    FROM declared_files LEFT JOIN loaded_lines USING (dataset)
    GROUP BY dataset
),
nation_years AS (
    SELECT DISTINCT trim(texts[1], ' ') AS nation_id, try_cast(texts[2] AS INTEGER) AS year
    FROM (
        SELECT json_extract_string(record, ['$."Nation ID"', '$.Year', '$.Population']) AS texts
        FROM (SELECT unnest(json_extract(document, '$.data[*]')) AS record FROM loaded_documents)
    )
    WHERE nation_id IS NOT NULL AND year IS NOT NULL AND trim(texts[2], ' ') ~ '^[+-]?\d+$'
      AND trim(texts[3], ' ') ~ '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
      AND try_cast(trunc(try_cast(texts[3] AS DOUBLE)) AS BIGINT) > 0
)
SELECT 'bronze' AS layer, dataset AS table_name, lines AS row_count FROM delimited
UNION ALL SELECT 'bronze', 'population', count(*) FROM loaded_documents
UNION ALL SELECT 'silver', dataset, keys FROM delimited
UNION ALL SELECT 'silver', 'population', count(*) FROM nation_years
UNION ALL SELECT 'gold', 'population_stats', 1
UNION ALL SELECT 'gold', 'best_year', count(DISTINCT series_id) FROM full_refresh WHERE period < 'Q05'
UNION ALL SELECT 'gold', 'series_population', count(*) FROM full_refresh LEFT JOIN nation_years USING (year)
          WHERE series_id = 'PRS30006032' AND period = 'Q01'
