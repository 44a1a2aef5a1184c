-- Covers the usual links and character references; the rarer ones have their own tests.
SELECT listing_id,
       replace(replace(replace(replace(entry.name, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&')
           AS file_name,
       try_strptime(concat_ws(' ', entry.day, entry.clock, entry.half), '%m/%d/%Y %I:%M %p') AS last_modified,
       entry.size::BIGINT AS size_bytes,
       CASE WHEN entry.link LIKE '%://%' THEN entry.link
            WHEN entry.link LIKE '/%' THEN regexp_extract(page, '^\w+://[^/]*') || entry.link
            ELSE regexp_replace(page, '[^/]*$', '') || regexp_replace(entry.link, '^\./', '') END AS url
FROM (
    SELECT listing_id, page,
           regexp_extract(piece,
               '>\s*(\d\d?/\d\d?/\d{4})\s+(\d\d?:\d\d)\s+([AP]M)\s+(\d+)\s*(?i:<a\s[^>]*href)="([^"]*)"[^>]*>([^<]*)$',
               ['day', 'clock', 'half', 'size', 'link', 'name']) AS entry
    FROM (
        SELECT listing_id, url AS page,
               unnest(regexp_split_to_array(regexp_extract(html, '(?is)<pre[\s>].*?(</pre>|$)'), '(?i)</a')[:-2])
                   AS piece
        FROM listing_pages
        WHERE http_status = 200
    )
)
WHERE last_modified IS NOT NULL
