-- uses: loaded_documents
SELECT source_file, json_extract_string(document, '$.columns[*]') AS column_names,
       json_array_length(document, '$.data')::INTEGER AS record_count
FROM loaded_documents
