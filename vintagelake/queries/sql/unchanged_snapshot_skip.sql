SELECT response_id, url, sha256(body) AS sha256, written,
       last_value(if(written, response_id, NULL) IGNORE NULLS) OVER (PARTITION BY url ORDER BY fetched_at, response_id)
           AS copy_id
FROM (
    SELECT *, body IS DISTINCT FROM lag(body) OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS written
    FROM api_responses
    WHERE http_status = 200 AND json_valid(body)
)
