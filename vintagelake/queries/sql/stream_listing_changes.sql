-- uses: listing_extract
SELECT *, if(previous_modified IS NULL, 'new', 'updated') AS change
FROM (
    SELECT listing_id, file_name, fetched_at AT TIME ZONE 'UTC' AS fetched_at, last_modified,
           max(last_modified) OVER (PARTITION BY file_name ORDER BY fetched_at, listing_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_modified
    FROM (SELECT listing_id, file_name, max(last_modified) AS last_modified FROM listing_extract GROUP BY ALL)
    JOIN listing_pages USING (listing_id)
)
WHERE previous_modified IS NULL OR last_modified > previous_modified
