-- uses: silver_all_data, silver_series
SELECT series_id, begin_year, end_year, first_year, last_year, coalesce(present, 0) AS quarter_count,
       coalesce(span - present, 0) AS missing_quarters,
       CASE WHEN present IS NULL THEN 'no_data' WHEN measure_code IS NULL THEN 'not_in_catalog'
            WHEN begin_year = first_year AND end_year = last_year THEN 'ok' ELSE 'range_differs' END AS status
FROM (
    SELECT series_id, min(year) AS first_year, max(year) AS last_year, count(*) AS present,
           max(year * 4 + ascii(period[3])) - min(year * 4 + ascii(period[3])) + 1 AS span
    FROM silver_all_data
    WHERE period < 'Q05'
    GROUP BY series_id
)
FULL JOIN silver_series USING (series_id)
