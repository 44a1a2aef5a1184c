-- uses: releases, checked_series, checked_lookups, sound_snapshot_records
WITH descriptions AS (
    SELECT * REPLACE (
        nullif(base_year, '-') AS base_year,
        if(begin_year ~ '^[+-]?\d+$', try_cast(begin_year AS INTEGER), NULL) AS begin_year,
        if(end_year ~ '^[+-]?\d+$', try_cast(end_year AS INTEGER), NULL) AS end_year)
    FROM (
        SELECT stamp, trim(COLUMNS('^(series_id|seasonal|.*_codes?|.*_year|.*_period)$'), ' ')
        FROM checked_series
        WHERE fits AND good_id AND good_measure
    )
),
ranked AS (
    SELECT dataset AS table_name, rank() OVER (per_key ORDER BY stamp DESC) AS by_age,
           rank() OVER (per_key ORDER BY stamp DESC, value DESC, footnote_codes DESC) AS by_content,
           row_number() OVER per_key AS place
    FROM releases WINDOW per_key AS (PARTITION BY dataset, series_id, year, period)
    UNION ALL
    SELECT 'series', rank() OVER (per_id ORDER BY stamp DESC),
           rank() OVER (per_id ORDER BY stamp DESC, sector_code DESC, class_code DESC, measure_code DESC,
               duration_code DESC, seasonal DESC, base_year DESC, footnote_codes DESC, begin_year DESC,
               begin_period DESC, end_year DESC, end_period DESC),
           row_number() OVER per_id
    FROM descriptions WINDOW per_id AS (PARTITION BY series_id)
    UNION ALL
    SELECT kind, rank() OVER (per_code ORDER BY stamp DESC),
           rank() OVER (per_code ORDER BY stamp DESC, trim(label, ' ') DESC, trim(abbr, ' ') DESC,
               if(display_level ~ '^ *[+-]?\d+ *$', try_cast(display_level AS INTEGER), NULL) DESC,
               trim(selectable, ' ') DESC,
               if(sort_sequence ~ '^ *[+-]?\d+ *$', try_cast(sort_sequence AS INTEGER), NULL) DESC),
           row_number() OVER per_code
    FROM checked_lookups WHERE fits AND good_code WINDOW per_code AS (PARTITION BY kind, trim(code, ' '))
    UNION ALL
    SELECT 'population', rank() OVER (per_year ORDER BY stamp DESC),
           rank() OVER (per_year ORDER BY stamp DESC, population DESC, nation DESC), row_number() OVER per_year
    FROM sound_snapshot_records WHERE nation_id IS NOT NULL AND year IS NOT NULL AND population > 0
    WINDOW per_year AS (PARTITION BY nation_id, year)
),
delivered AS (
    SELECT dataset AS table_name, count(kind) AS input_rows
    FROM declared_files LEFT JOIN code_lookups ON kind = dataset WHERE is_lookup GROUP BY dataset
    UNION ALL SELECT 'all_data', count(*) FROM all_data
    UNION ALL SELECT 'current_data', count(*) FROM current_data
    UNION ALL SELECT 'series', count(*) FROM series_catalog
    UNION ALL SELECT 'population', count(*) FROM population_records
)
SELECT table_name, input_rows, input_rows - count(place) AS invalid_rows,
       count(*) FILTER (by_age > 1) AS superseded_rows,
       count(*) FILTER (by_content = 1) - count(*) FILTER (place = 1) AS repeated_rows,
       count(*) FILTER (by_age = 1 AND by_content > 1) AS conflicting_rows,
       count(*) FILTER (place = 1) AS published_rows
FROM delivered LEFT JOIN ranked USING (table_name)
GROUP BY table_name, input_rows
