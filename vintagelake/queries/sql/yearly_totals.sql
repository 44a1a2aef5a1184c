-- uses: silver_all_data
SELECT series_id, year, max(value) FILTER (period = 'Q01') AS q01, max(value) FILTER (period = 'Q02') AS q02,
       max(value) FILTER (period = 'Q03') AS q03, max(value) FILTER (period = 'Q04') AS q04,
       max(value) FILTER (period = 'Q05') AS annual_average,
       (count(*) FILTER (period < 'Q05'))::INTEGER AS quarter_count,
       round(sum(value) FILTER (period < 'Q05'), 6) AS total
FROM silver_all_data
GROUP BY series_id, year
