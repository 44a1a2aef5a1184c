-- uses: series_labels
SELECT series_id, year, period, value, series_labels.* EXCLUDE (series_id, survey_code, survey_abbreviation),
       (SELECT label FROM silver_lookups WHERE kind = 'period' AND code = period) AS period_name
FROM silver_all_data JOIN series_labels USING (series_id)
