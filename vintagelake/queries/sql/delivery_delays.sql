-- uses: version_inventory
SELECT table_name, strftime(stamp, '%Y-%m') AS month, count(*) AS versions, avg(hours) AS mean_hours,
       max(hours) AS max_hours, count(*) FILTER (hours > 48) AS overdue_versions
FROM (SELECT *, (floor(epoch(first_landed)) - epoch(stamp)) / 3600 AS hours FROM version_inventory)
WHERE stamp IS NOT NULL
GROUP BY ALL
