-- uses: source_sync, population_landing, bronze_positional, loaded_releases, loaded_records
WITH landed AS (SELECT split_part(landed_path, '/', 2) AS source_file FROM source_sync WHERE outcome = 'landed'),
judged AS (
    SELECT names IS NOT DISTINCT FROM header AND bad_lines = 0 AS sound
    FROM file_versions JOIN bronze_positional USING (source_file) SEMI JOIN landed USING (source_file)
    UNION ALL
    SELECT source_file IN (SELECT source_file FROM loaded_documents) FROM population_landing WHERE outcome = 'landed'
),
chosen AS (
    SELECT DISTINCT ON (nation_id, year) good FROM loaded_records ORDER BY stamp DESC, population DESC NULLS LAST
),
counts AS (
    SELECT (SELECT count(*) FROM landed) AS files,
           (SELECT count(*) FROM source_sync WHERE outcome = 'failed') AS failed_files,
           (SELECT count(*) FROM population_landing WHERE outcome = 'landed') AS answers,
           (SELECT count(*) FROM population_landing WHERE outcome IN ('http_error', 'not_json')) AS failed_answers,
           (SELECT count(*) FROM judged WHERE sound) AS sound_files,
           (SELECT count(*) FROM judged WHERE NOT sound) AS refused_files,
           (SELECT count(*) FROM chosen WHERE NOT good) AS blocking_records,
           (SELECT count(DISTINCT source_file) FROM loaded_records WHERE NOT good) AS spoiled_files,
           (SELECT count(DISTINCT series_id) FROM loaded_releases SEMI JOIN landed USING (source_file)
            WHERE period < 'Q05') AS best_years
),
runs AS (
    SELECT *, unnest([1, 2, 3]) AS run_no, if(failed_files + failed_answers > 0, 2, 1) AS first_refresh,
           if(refused_files + blocking_records > 0, 3, first_refresh) AS first_success
    FROM counts
)
SELECT run_no, task, status, new_files, failures, if(run_no >= first_success, best_years, 0) AS gold_rows
FROM (
    SELECT *, 'file_sync' AS task, if(run_no = 1 AND failed_files > 0, 'failed', 'succeeded') AS status,
           if(run_no = 1, files, 0) AS new_files, if(run_no = 1, failed_files, 0) AS failures
    FROM runs
    UNION ALL
    SELECT *, 'population_fetch', if(run_no = 1 AND failed_answers > 0, 'failed', 'succeeded'),
           if(run_no = 1, answers, 0), if(run_no = 1, failed_answers, 0)
    FROM runs
    UNION ALL
    SELECT *, 'refresh',
           CASE WHEN run_no < first_refresh THEN 'skipped' WHEN run_no < first_success THEN 'failed' ELSE 'succeeded'
           END AS status,
           if(run_no = first_success, sound_files - if(run_no = 3, spoiled_files, 0), 0),
           if(status = 'failed', refused_files, 0)
    FROM runs
)
