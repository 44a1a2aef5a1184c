-- uses: releases, stream_best_year, sound_snapshot_records
WITH observed AS (
    SELECT DISTINCT ON (series_id, year, period) 'all_data' AS silver_table, series_id AS item_id, year, period,
           value AS figure, source_file
    FROM releases
    WHERE dataset = 'all_data'
    ORDER BY stamp DESC NULLS LAST, value DESC, source_file DESC
),
counted AS (
    SELECT DISTINCT ON (nation_id, year) 'population' AS silver_table, nation_id AS item_id, year,
           NULL::VARCHAR AS period, population::DOUBLE AS figure, source_file
    FROM sound_snapshot_records
    WHERE nation_id IS NOT NULL AND year IS NOT NULL AND population > 0
    ORDER BY stamp DESC NULLS LAST, population DESC, source_file DESC
),
paired AS (SELECT * FROM observed WHERE item_id = 'PRS30006032' AND period = 'Q01'),
landings AS (
    SELECT 'all_data' AS silver_table, source_file, min(landed_at) AS landed_at FROM all_data GROUP BY source_file
    UNION ALL
    SELECT 'population', source_file, min(landed_at) FROM population_snapshots GROUP BY source_file
)
SELECT used.*, landed_at AT TIME ZONE 'UTC' AS first_landed
FROM (
    SELECT 'best_year' AS gold_table, observed.*
    FROM observed JOIN stream_best_year AS best ON item_id = series_id AND observed.year = best.year
    WHERE period < 'Q05'
    UNION ALL SELECT 'population_stats', * FROM counted WHERE item_id = '01000US' AND year BETWEEN 2013 AND 2018
    UNION ALL SELECT 'series_population', * FROM paired
    UNION ALL SELECT 'series_population', * FROM counted WHERE year IN (SELECT year FROM paired)
) AS used
JOIN landings USING (silver_table, source_file)
