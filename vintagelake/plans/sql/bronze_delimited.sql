-- The data lines of newly landed files, by column position, each with the rules that it breaks.
WITH data_lines AS (
    -- A file arrives in pieces, whose text is whole lines that follow the header.
    SELECT source_file, explode(split(replace(text, '\r\n', '\n'), '\n')) AS _line
    FROM landed_$name
    WHERE regexp_replace(source_file, r'(\.[0-9]+)?(_[0-9]{8}_[0-9]{6})?\z', '') = $file_type
),
named AS (
    SELECT $fields,
           if(size(_fields) = $width, NULL, _line) AS _rescued_data,
           source_file
    -- Without the generator, a filter on the rules would split each line again for every field that it tests.
    FROM (SELECT *, explode(array(split(_line, '\t'))) AS _fields FROM data_lines WHERE _line != '')
)
SELECT *, array_remove(array(
           $rules), '') AS broken_rules
FROM named
