-- uses: checked_observations
WITH deliveries AS (
    SELECT DISTINCT source_file, landed_at, file_name, stamp
    FROM checked_observations
    WHERE dataset = 'all_data' AND stamp IS NOT NULL
)
SELECT own.source_file, own.landed_at, bool_or(earlier.stamp > own.stamp) AS late,
       bool_or(earlier.source_file = own.source_file) AS repeated, max(earlier.stamp) AS newest_stamp
FROM deliveries AS own
JOIN deliveries AS earlier ON earlier.file_name = own.file_name AND earlier.landed_at < own.landed_at
GROUP BY own.source_file, own.landed_at
HAVING late OR repeated
