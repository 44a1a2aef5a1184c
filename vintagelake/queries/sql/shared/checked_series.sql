-- Every row of the series table with its stamp and the outcome of each rule.
SELECT *, try_strptime(regexp_extract(source_file, '_\d{8}_\d{6}$'), '_%Y%m%d_%H%M%S') AS stamp,
       _rescued_data IS NULL AS fits,
       coalesce(trim(series_id, ' ') ~ '^PR[SU]\d{8}$', false) AS good_id,
       coalesce(trim(measure_code, ' ') ~ '^\d\d$', false) AS good_measure
FROM series_catalog
