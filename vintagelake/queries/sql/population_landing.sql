SELECT response_id,
       coalesce(fault, if(response_id = max(response_id) OVER (PARTITION BY name, fault), 'landed', 'overwritten'))
           AS outcome,
       if(outcome = 'landed', name, NULL) AS source_file,
       if(outcome = 'landed', strlen(body), NULL) AS size_bytes
FROM (
    SELECT *, strftime(fetched_at AT TIME ZONE 'UTC', 'population_%Y%m%d_%H%M%S.json') AS name,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN json_valid(body) IS NOT TRUE THEN 'not_json' END AS fault
    FROM api_responses
)
