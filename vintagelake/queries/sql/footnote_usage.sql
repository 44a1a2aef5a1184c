-- uses: silver_all_data, silver_lookups
SELECT footnote_code, period,
       (SELECT label FROM silver_lookups WHERE kind = 'footnote' AND code = footnote_code) AS footnote_text,
       (SELECT label FROM silver_lookups WHERE kind = 'period' AND code = period) AS period_name,
       count(DISTINCT (series_id, year)) AS observation_count, count(DISTINCT series_id) AS series_count
FROM (SELECT *, trim(unnest(string_split(footnote_codes, ',')), ' ') AS footnote_code FROM silver_all_data)
WHERE footnote_code != ''
GROUP BY footnote_code, period
