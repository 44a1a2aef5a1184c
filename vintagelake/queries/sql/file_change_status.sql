-- uses: listed_files, setup_layers
SELECT listed.*, state.last_modified AS stored_modified,
       CASE WHEN state.file_name IS NULL THEN 'new'
            WHEN state.last_modified IS NULL OR listed.last_modified > state.last_modified THEN 'updated'
            ELSE 'unchanged' END AS status
FROM listed_files AS listed LEFT JOIN setup_layers AS state ON state.file_name = listed.file_name
