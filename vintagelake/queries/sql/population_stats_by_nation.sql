-- uses: silver_population
SELECT nation_id, arg_max_null(nation, year) AS nation, count(*)::INTEGER AS year_count,
       avg(population) AS mean_population, stddev_samp(population) AS stddev_population
FROM silver_population
WHERE year >= 2013 AND year <= 2018
GROUP BY nation_id
