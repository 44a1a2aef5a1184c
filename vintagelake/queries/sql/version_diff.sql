-- uses: version_order
WITH matched AS (
    SELECT own.file_name, own.stamp, previous_stamp, count(*) AS size,
           count(*) FILTER (own.value != earlier.value) AS changed,
           count(*) FILTER (own.value = earlier.value) AS unchanged
    FROM version_values AS own
    JOIN version_order USING (file_name, stamp)
    LEFT JOIN version_values AS earlier ON earlier.file_name = own.file_name AND earlier.stamp = previous_stamp
        AND earlier.series_id = own.series_id AND earlier.year = own.year AND earlier.period = own.period
    GROUP BY ALL
)
SELECT file_name, stamp, previous_stamp, size - changed - unchanged AS added,
       lag(size, 1, 0) OVER (PARTITION BY file_name ORDER BY stamp) - changed - unchanged AS removed,
       changed, unchanged
FROM matched
