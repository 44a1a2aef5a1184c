SELECT source_file, record_no::INTEGER AS record_no, trim(record['Nation'], ' ') AS nation,
       trim(record['Nation ID'], ' ') AS nation_id,
       if(record['Year'] ~ '^ *[+-]?\d+ *$', try_cast(record['Year'] AS INTEGER), NULL) AS year,
       CASE WHEN record['Population'] ~ '^ *[+-]?\d+(\.\d*)? *$'
                THEN try_cast(split_part(record['Population'], '.', 1) AS BIGINT)
            WHEN record['Population'] ~ '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
                THEN try_cast(trunc(try_cast(record['Population'] AS DOUBLE)) AS BIGINT)
       END AS population
FROM (SELECT source_file, unnest(data) AS record, generate_subscripts(data, 1) AS record_no FROM population_snapshots)
