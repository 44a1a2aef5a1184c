-- Every row of both observation tables, with its file's name and stamp and the rules that it breaks.
SELECT * REPLACE (landed_at AT TIME ZONE 'UTC' AS landed_at),
       regexp_replace(source_file, '_\d{8}_\d{6}$', '') AS file_name,
       try_strptime(regexp_extract(source_file, '_\d{8}_\d{6}$'), '_%Y%m%d_%H%M%S') AS stamp,
       list_filter([
           if(_rescued_data IS NULL, NULL, 'no_rescued_data'),
           if(trim(period, ' ') ~ '^Q0[1-5]$', NULL, 'period_format'),
           if(trim(series_id, ' ') ~ '^PR[SU]\d{8}$', NULL, 'series_id_format'),
           if(trim(value, ' ') ~ '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$' AND isfinite(try_cast(value AS DOUBLE)),
              NULL, 'value_numeric'),
           if(trim(year, ' ') ~ '^\d{4}$', NULL, 'year_format')
       ], lambda name: name IS NOT NULL) AS broken_rules
FROM (
    SELECT 'all_data' AS dataset, * FROM all_data
    UNION ALL BY NAME
    SELECT 'current_data' AS dataset, * FROM current_data
)
