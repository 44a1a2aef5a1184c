-- uses: gold_series_population
SELECT row_number() OVER (ORDER BY year, population NULLS FIRST) AS row_no, * FROM gold_series_population
