-- uses: checked_series, checked_lookups
SELECT dataset, unnest(rules) AS rule, checked_rows, unnest(counts) AS violations
FROM (
    SELECT 'series' AS dataset, ['no_rescued_data', 'series_id_format', 'measure_code_format'] AS rules,
           count(*) AS checked_rows,
           [count(*) FILTER (NOT fits), count(*) FILTER (NOT good_id), count(*) FILTER (NOT good_measure)] AS counts
    FROM checked_series
    UNION ALL
    SELECT dataset, ['no_rescued_data', dataset || '_code_format'], count(kind),
           [count(*) FILTER (NOT fits), count(*) FILTER (NOT good_code)]
    FROM declared_files LEFT JOIN checked_lookups ON kind = dataset
    WHERE is_lookup
    GROUP BY dataset
)
