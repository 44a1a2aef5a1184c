-- uses: releases
SELECT series_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM releases
WHERE dataset = 'all_data'
GROUP BY series_id
QUALIFY estimated_rows * 1000 >= total_rows
