-- uses: source_sync, releases, loaded_releases, checked_lookups, bronze_lookups
WITH landed AS (
    SELECT split_part(landed_path, '/', 2) AS source_file, last_modified AS stamp
    FROM source_sync
    WHERE outcome = 'landed'
),
quarters AS (
    SELECT DISTINCT ON (series_id, year, period) series_id, year, value
    FROM (
        SELECT series_id, year, period, value, stamp FROM releases WHERE dataset = 'all_data'
        UNION ALL
        SELECT series_id, year, period, value, stamp FROM loaded_releases SEMI JOIN landed USING (source_file)
    )
    WHERE period < 'Q05'
    ORDER BY series_id, year, period, stamp DESC NULLS LAST, value DESC
),
texts AS (
    SELECT DISTINCT ON (kind, tidy_code) kind, trim(code, ' ') AS tidy_code, trim(label, ' ') AS text
    FROM (
        SELECT kind, code, label, stamp FROM checked_lookups WHERE fits AND good_code
        UNION ALL
        SELECT kind, code, label, stamp FROM bronze_lookups JOIN landed USING (source_file)
    )
    ORDER BY kind, tidy_code, stamp DESC NULLS LAST, text DESC NULLS LAST
),
best AS (
    SELECT DISTINCT ON (series_id) series_id, year, round(sum(value), 6) AS total
    FROM quarters
    GROUP BY series_id, year
    ORDER BY series_id, total DESC, year DESC
)
SELECT series_id, series_id[1:2] AS survey_code, series_id[3] AS season_code, series_id[4:7] AS sector_code,
       series_id[8] AS class_code, series_id[9:10] AS measure_code, series_id[11] AS duration_code,
       'Major Sector Productivity and Costs Index' AS survey_abbreviation,
       (SELECT text FROM texts WHERE kind = 'seasonal' AND tidy_code = series_id[3]) AS seasonal_text,
       (SELECT text FROM texts WHERE kind = 'sector' AND tidy_code = series_id[4:7]) AS sector_name,
       (SELECT text FROM texts WHERE kind = 'class' AND tidy_code = series_id[8]) AS class_text,
       (SELECT text FROM texts WHERE kind = 'measure' AND tidy_code = series_id[9:10]) AS measure_text,
       (SELECT text FROM texts WHERE kind = 'duration' AND tidy_code = series_id[11]) AS duration_text,
       year, total
FROM best
