-- uses: loaded_lines
SELECT source_file,
       CASE WHEN fetched_at < '2026-03-01' THEN 1 WHEN fetched_at < '2026-05-01' THEN 2 ELSE 3 END AS run_no,
       count(*) AS row_count
FROM loaded_lines
WHERE dataset = 'all_data'
GROUP BY ALL
