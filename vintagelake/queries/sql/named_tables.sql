-- uses: loaded_lines, loaded_records
WITH refreshes(refresh_no, due) AS (VALUES (1, TIMESTAMP '2026-05-01'), (2, TIMESTAMP 'infinity')),
lines AS (SELECT * FROM loaded_lines JOIN refreshes ON fetched_at < due),
keyed AS (
    SELECT DISTINCT ON (refresh_no, dataset, key) refresh_no, dataset,
           [trim(field, ' ') FOR field IN fields[:if(dataset LIKE '%data', 3, 1)]] AS key,
           if(dataset LIKE '%data', try_cast(fields[4] AS DOUBLE), NULL) AS value
    FROM lines
    ORDER BY stamp DESC, value DESC
),
people AS (
    SELECT DISTINCT ON (refresh_no, nation_id, year) refresh_no, nation_id, year, population
    FROM loaded_records JOIN refreshes ON stamp < due
    WHERE good
    ORDER BY stamp DESC, population DESC
),
stored(refresh_no, layer, table_name, figure) AS (
    SELECT refresh_no, 'silver', dataset, value FROM keyed
    UNION ALL SELECT refresh_no, 'silver', 'population', population FROM people
    UNION ALL SELECT refresh_no, 'bronze', dataset, NULL FROM lines
    UNION ALL SELECT refresh_no, 'bronze', 'population', NULL
              FROM loaded_records JOIN refreshes ON stamp < due GROUP BY refresh_no, source_file
    UNION ALL SELECT refresh_no, 'gold', 'population_stats',
                     avg(population) FILTER (nation_id = '01000US' AND year BETWEEN 2013 AND 2018)
              FROM refreshes LEFT JOIN people USING (refresh_no) GROUP BY refresh_no
    UNION ALL SELECT refresh_no, 'gold', 'best_year', max(total)
              FROM (
                  SELECT refresh_no, key[1] AS series_id, key[2] AS year, round(sum(value), 6) AS total
                  FROM keyed WHERE dataset = 'all_data' AND key[3] < 'Q05' GROUP BY ALL
              )
              GROUP BY refresh_no, series_id
    UNION ALL SELECT keyed.refresh_no, 'gold', 'series_population', value
              FROM keyed LEFT JOIN people ON keyed.refresh_no = people.refresh_no AND try_cast(key[2] AS INTEGER) = year
              WHERE dataset = 'all_data' AND key[1] = 'PRS30006032' AND key[3] = 'Q01'
),
names(layer, table_name) AS (
    SELECT unnest(['bronze', 'silver']), dataset FROM (SELECT dataset FROM declared_files UNION ALL SELECT 'population')
    UNION ALL SELECT 'gold', unnest(['population_stats', 'best_year', 'series_population'])
)
SELECT refresh_no, layer, table_name, count(stored.layer) AS row_count, sum(figure) AS figure_sum
FROM (SELECT unnest([1, 2]) AS refresh_no, * FROM names) LEFT JOIN stored USING (refresh_no, layer, table_name)
GROUP BY ALL
