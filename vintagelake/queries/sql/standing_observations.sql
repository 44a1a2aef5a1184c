-- uses: newest_releases, version_order
SELECT series_id, year, period, value, stamp
FROM newest_releases
WHERE dataset = 'all_data' AND (stamp IS NULL OR concat(series_id, year, period) IN (
    SELECT concat(series_id, year, period)
    FROM version_values JOIN version_order USING (file_name, stamp)
    WHERE next_stamp IS NULL))
