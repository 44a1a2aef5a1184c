-- Every lookup row of a known kind with its stamp and the outcome of each rule.
-- uses: declared_files
SELECT code_lookups.*, try_strptime(regexp_extract(source_file, '_\d{8}_\d{6}$'), '_%Y%m%d_%H%M%S') AS stamp,
       _rescued_data IS NULL AS fits, coalesce(regexp_full_match(trim(code, ' '), first_field), false) AS good_code
FROM code_lookups JOIN declared_files ON kind = dataset AND is_lookup
