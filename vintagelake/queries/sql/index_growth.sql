-- uses: silver_all_data
SELECT own.series_id, own.year, own.period, 100 * (own.value - base.value) / base.value AS growth_pct,
       published.value AS published_pct
FROM silver_all_data AS own
JOIN silver_all_data AS base ON base.series_id = own.series_id AND base.year = own.year - 1 AND base.period = own.period
LEFT JOIN silver_all_data AS published
    ON published.series_id = own.series_id[:10] || '1' AND published.year = own.year AND published.period = own.period
WHERE own.series_id LIKE '%3' AND base.value != 0
