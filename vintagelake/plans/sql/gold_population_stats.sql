-- Mean and sample standard deviation of one nation's population from 2013 to 2018.
SELECT avg(population) AS mean_population, stddev_samp(population) AS stddev_population
FROM silver_population
WHERE nation_id = '01000US' AND year BETWEEN 2013 AND 2018
