-- uses: all_series_population
SELECT series_id, count(*)::INTEGER AS year_count,
       if(count(DISTINCT value) > 1 AND count(DISTINCT population) > 1, corr(value, population), NULL) AS correlation
FROM all_series_population
WHERE population IS NOT NULL
GROUP BY series_id
HAVING count(*) >= 3
