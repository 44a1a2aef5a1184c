-- The codes and labels of every series that has an observation.
-- uses: silver_all_data, silver_lookups
SELECT *, 'Major Sector Productivity and Costs Index' AS survey_abbreviation,
       (SELECT label FROM silver_lookups WHERE kind = 'seasonal' AND code = season_code) AS seasonal_text,
       (SELECT label FROM silver_lookups WHERE kind = 'sector' AND code = sector_code) AS sector_name,
       (SELECT label FROM silver_lookups WHERE kind = 'class' AND code = class_code) AS class_text,
       (SELECT label FROM silver_lookups WHERE kind = 'measure' AND code = measure_code) AS measure_text,
       (SELECT label FROM silver_lookups WHERE kind = 'duration' AND code = duration_code) AS duration_text
FROM (
    SELECT DISTINCT series_id, series_id[1:2] AS survey_code, series_id[3] AS season_code,
           series_id[4:7] AS sector_code, series_id[8] AS class_code, series_id[9:10] AS measure_code,
           series_id[11] AS duration_code
    FROM silver_all_data
)
