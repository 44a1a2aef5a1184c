-- uses: silver_all_data
SELECT series_id, count(*)::INTEGER AS quarter_count, regr_slope(value, moment) AS slope,
       regr_intercept(value, moment) AS intercept,
       if(count(DISTINCT value) > 1, corr(value, moment) ** 2, NULL) AS r_squared
FROM (SELECT *, year - 2015 + (ascii(period[3]) - ascii('1')) / 4 AS moment FROM silver_all_data WHERE period < 'Q05')
GROUP BY series_id
HAVING count(*) >= 8
