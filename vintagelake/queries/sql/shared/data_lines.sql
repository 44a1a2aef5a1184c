-- Every line after a version's header, with its fields and whether they keep the format rules.
-- uses: file_versions
SELECT *, coalesce(regexp_full_match(trim(fields[1], ' '), first_field) AND CASE
           WHEN is_lookup THEN true
           WHEN dataset = 'series' THEN trim(fields[4], ' ') ~ '^\d\d$'
           ELSE trim(fields[2], ' ') ~ '^\d{4}$' AND trim(fields[3], ' ') ~ '^Q0[1-5]$'
                AND trim(fields[4], ' ') ~ '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
                AND isfinite(try_cast(fields[4] AS DOUBLE))
       END, false) AS well_formed,
       well_formed AND len(fields) = len(header) AS good
FROM (
    SELECT *, [nullif(field, '') FOR field IN string_split(line, chr(9))] AS fields
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM file_versions)
    WHERE line_no > 1
)
