-- Every population snapshot with its stamp and the outcome of each rule.
SELECT source_file,
       try_strptime(regexp_extract(source_file, '_\d{8}_\d{6}\.json$'), '_%Y%m%d_%H%M%S.json') AS stamp,
       _rescued_data IS NULL AS fits,
       coalesce(len(data) > 0, false) AS has_data,
       list_sort("columns") IS NOT DISTINCT FROM ['Nation', 'Nation ID', 'Population', 'Year'] AS good_columns
FROM population_snapshots
