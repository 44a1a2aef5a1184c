-- uses: data_lines
WITH drifts AS (
    SELECT source_file, names,
           CASE WHEN names = header THEN 'none'
                WHEN names[:5] = header AND list_unique(names) = len(names) AND NOT list_contains(names, '')
                    THEN 'additive'
                ELSE 'breaking' END AS drift
    FROM file_versions
    WHERE dataset = 'all_data'
),
sound AS (
    SELECT source_file, count(*) AS lines, sum(list_count(fields[6:]))::BIGINT AS filled
    FROM data_lines
    GROUP BY source_file
    HAVING bool_and(well_formed AND len(fields) = len(names))
)
SELECT drifts.source_file, drift, if(drift = 'additive', names[6:], []) AS added_columns,
       coalesce(lines, 0) AS loaded_rows, coalesce(filled, 0) AS added_values
FROM drifts LEFT JOIN sound ON sound.source_file = drifts.source_file AND drift != 'breaking'
