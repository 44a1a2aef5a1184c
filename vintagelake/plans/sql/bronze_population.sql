-- One nested row per newly landed snapshot, with the rules that it breaks.
WITH parsed AS (
    SELECT source_file, text, explode(array(from_json(
               text, $schema,
               map('columnNameOfCorruptRecord', 'misfit', $options)))) AS snapshot
    FROM landed_population
),
named AS (
    SELECT snapshot.* EXCEPT (misfit),
           if(snapshot.misfit IS NULL
                  AND array_size(array_except(json_object_keys(text), array($keys))) = 0
                  AND exists(snapshot.data, record -> record IS NULL) IS NOT TRUE,
              NULL, text) AS _rescued_data,
           source_file
    FROM parsed
)
SELECT *, array_remove(array(
           $rules), '') AS broken_rules
FROM named
