SELECT regexp_replace(file_name, '\.\d+$', '') AS file_type,
       sum(attempts)::BIGINT AS attempts, sum(unanswered)::BIGINT AS unanswered, sum(refused)::BIGINT AS refused,
       count(stamp) AS versions,
       count(stamp) FILTER (first_success > first_attempt) AS recovered_versions,
       count(stamp) FILTER (first_success IS NULL) AS missing_versions
FROM (
    SELECT file_name, date_trunc('second', last_modified AT TIME ZONE 'UTC') AS stamp, count(*) AS attempts,
           count(*) FILTER (http_status IS NULL OR (http_status = 200 AND body IS NULL)) AS unanswered,
           count(*) FILTER (http_status != 200) AS refused,
           min(download_id) AS first_attempt,
           min(download_id) FILTER (http_status = 200 AND body IS NOT NULL) AS first_success
    FROM downloads
    GROUP BY file_name, stamp
)
GROUP BY ALL
