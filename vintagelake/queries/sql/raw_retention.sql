-- uses: releases
WITH suppliers AS (
    SELECT source_file
    FROM releases
    WHERE dataset = 'all_data'
    QUALIFY stamp = max(stamp) OVER (PARTITION BY series_id, year, period)
),
files AS (
    SELECT source_file, count(*) AS row_count,
           if(stamp IS NULL, NULL, dense_rank() OVER (PARTITION BY file_name ORDER BY stamp DESC NULLS LAST))::INTEGER
               AS age_rank
    FROM checked_observations
    WHERE dataset = 'all_data'
    GROUP BY source_file, file_name, stamp
)
SELECT *, CASE WHEN age_rank IS NULL THEN 'keep_unstamped' WHEN age_rank <= 3 THEN 'keep_recent'
               WHEN source_file IN (FROM suppliers) THEN 'keep_needed' ELSE 'expire' END AS decision
FROM files
