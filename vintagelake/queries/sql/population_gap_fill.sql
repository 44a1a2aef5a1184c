-- uses: silver_population
SELECT years.nation_id, years.year::INTEGER AS year,
       below.population + if(below.year = above.year, 0,
           (above.population - below.population)::DOUBLE * (years.year - below.year) / (above.year - below.year))
           AS population,
       below.year != above.year AS interpolated
FROM (
    SELECT nation_id, unnest(generate_series(min(year), max(year))) AS year FROM silver_population GROUP BY nation_id
) AS years
ASOF JOIN silver_population AS below ON years.nation_id = below.nation_id AND years.year >= below.year
ASOF JOIN silver_population AS above ON years.nation_id = above.nation_id AND years.year <= above.year
