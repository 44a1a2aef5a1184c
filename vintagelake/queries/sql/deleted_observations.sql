-- uses: version_order
SELECT held.*, next_stamp AS removed_at
FROM (
    SELECT file_name, series_id, year, period, arg_max(value, stamp) AS last_value, max(stamp) AS last_seen
    FROM version_values
    GROUP BY ALL
) AS held
JOIN version_order ON version_order.file_name = held.file_name AND stamp = last_seen
WHERE next_stamp IS NOT NULL
