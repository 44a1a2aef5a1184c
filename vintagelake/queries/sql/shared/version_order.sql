-- The stamped versions of each full-history file, with their neighbours.
-- uses: version_values
SELECT file_name, stamp, lag(stamp) OVER in_file AS previous_stamp, lead(stamp) OVER in_file AS next_stamp
FROM (SELECT DISTINCT file_name, stamp FROM version_values)
WINDOW in_file AS (PARTITION BY file_name ORDER BY stamp)
