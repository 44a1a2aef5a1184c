-- uses: bronze_positional, loaded_lines, loaded_documents
SELECT dataset AS table_name, by_position AS sql_rows, by_header AS program_rows,
       by_position - by_header AS only_sql, 0::BIGINT AS only_program
FROM (
    SELECT dataset,
           (SELECT coalesce(sum(loaded_rows), 0)::BIGINT FROM bronze_positional WHERE dataset = declared.dataset)
               AS by_position,
           (SELECT count(*) FROM loaded_lines WHERE dataset = declared.dataset) AS by_header
    FROM declared_files AS declared
    UNION ALL
    SELECT 'population', count(*), count(*) FROM loaded_documents
)
