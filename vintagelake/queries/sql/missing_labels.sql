-- uses: silver_all_data, silver_lookups
SELECT used.kind, used.code, if(known.code IS NULL, 'no_row', 'no_label') AS reason,
       count(DISTINCT series_id) AS series_count, count(*) AS observation_count
FROM (
    SELECT series_id, unnest(['seasonal', 'sector', 'class', 'measure', 'duration']) AS kind,
           unnest([series_id[3], series_id[4:7], series_id[8], series_id[9:10], series_id[11]]) AS code
    FROM silver_all_data
) AS used
LEFT JOIN silver_lookups AS known ON known.kind = used.kind AND known.code = used.code
WHERE coalesce(label, '') = ''
GROUP BY ALL
