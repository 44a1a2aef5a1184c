-- One entry per file name in each directory's latest page that has a listing.
-- uses: listing_extract
SELECT DISTINCT ON (file_name) file_name, last_modified, size_bytes, url
FROM listing_extract
WHERE listing_id IN (
    SELECT arg_max(listing_id, (fetched_at, listing_id))
    FROM listing_pages
    WHERE http_status = 200 AND regexp_matches(html, '(?i)<pre[\s>]')
    GROUP BY url)
ORDER BY file_name, last_modified DESC, size_bytes DESC, url DESC
