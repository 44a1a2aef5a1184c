-- uses: population_stats_by_nation
SELECT max(mean_population) AS mean_population, max(stddev_population) AS stddev_population
FROM population_stats_by_nation
WHERE nation_id = '01000US'
