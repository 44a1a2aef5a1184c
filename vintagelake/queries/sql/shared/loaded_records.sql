-- The typed records, good or not, of the landed population responses that have the declared shape.
-- uses: loaded_documents
SELECT source_file, strptime(source_file, 'population_%Y%m%d_%H%M%S.json') AS stamp, trim(texts[1], ' ') AS nation_id,
       if(texts[2] ~ '^ *[+-]?\d+ *$', try_cast(texts[2] AS INTEGER), NULL) AS year,
       CASE WHEN texts[3] ~ '^ *[+-]?\d+(\.\d*)? *$' THEN try_cast(split_part(texts[3], '.', 1) AS BIGINT)
            WHEN texts[3] ~ '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
                THEN try_cast(trunc(try_cast(texts[3] AS DOUBLE)) AS BIGINT)
       END AS population,
       coalesce(nation_id IS NOT NULL AND year IS NOT NULL AND population > 0, false) AS good
FROM (
    SELECT source_file, json_extract_string(record, ['$."Nation ID"', '$.Year', '$.Population']) AS texts
    FROM (SELECT source_file, unnest(json_extract(document, '$.data[*]')) AS record FROM loaded_documents)
)
