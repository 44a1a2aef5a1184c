-- uses: file_versions
SELECT source_file, dataset, array_to_string(header, ',') AS expected, array_to_string(names, ',') AS actual,
       coalesce(names = header, false) AS passed
FROM file_versions
