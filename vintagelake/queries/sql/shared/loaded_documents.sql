-- The landed population responses that have the declared shape.
-- uses: population_landing
SELECT source_file, document
FROM (
    SELECT source_file, try_cast(body AS JSON) AS document
    FROM api_responses JOIN population_landing USING (response_id)
    WHERE outcome = 'landed'
)
WHERE json_type(document) = 'OBJECT'
  AND list_has_all(['annotations', 'columns', 'data', 'page'], json_keys(document))
  AND coalesce(json_type(document, '$.annotations'), 'NULL') IN ('OBJECT', 'NULL')
  AND coalesce(json_type(document, '$.page'), 'NULL') IN ('OBJECT', 'NULL')
  AND list_distinct(json_type(document, '$.data[*]')) = ['OBJECT']
  AND list_sort(json_extract_string(document, '$.columns[*]')) = ['Nation', 'Nation ID', 'Population', 'Year']
