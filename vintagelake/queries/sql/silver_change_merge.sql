-- uses: releases
SELECT DISTINCT ON (series_id, year, period) series_id, year, period, value, stamp,
       (min(year(landed_at)) OVER (PARTITION BY series_id, year, period))::INTEGER AS inserted_batch,
       year(landed_at)::INTEGER AS written_batch
FROM releases
WHERE dataset = 'all_data'
ORDER BY series_id, year, period, stamp DESC NULLS LAST, value DESC, landed_at
