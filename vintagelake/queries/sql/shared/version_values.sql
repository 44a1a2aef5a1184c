-- The greatest value of each observation in each stamped version of a full-history file.
-- uses: releases
SELECT file_name, stamp, series_id, year, period, max(value) AS value
FROM releases
WHERE dataset = 'all_data' AND stamp IS NOT NULL
GROUP BY ALL
