-- uses: usable_downloads
SELECT file_name, stamp AS last_modified, if(body IS NULL, 'failed', 'landed') AS status, attempts,
       if(body IS NULL, NULL, stored || '/' || stored || strftime(stamp, '_%Y%m%d_%H%M%S')) AS landed_path,
       strlen(body) AS size_bytes, sha256(body) AS sha256
FROM (
    SELECT file_name, date_trunc('second', last_modified) AS stamp, count(*) AS attempts,
           replace(regexp_replace(file_name, '%(3A|25)', '%25\1', 'g'), ':', '%3A') AS stored,
           arg_max(body, download_id) FILTER (usable) AS body
    FROM usable_downloads
    WHERE last_modified IS NOT NULL
    GROUP BY ALL
)
