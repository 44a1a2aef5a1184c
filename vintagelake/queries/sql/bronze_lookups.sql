-- uses: loaded_lines
SELECT dataset AS kind, fields[1] AS code, fields[if(dataset = 'period', 3, 2)] AS label,
       if(dataset = 'period', fields[2], NULL) AS abbr, if(dataset = 'period', NULL, fields[3]) AS display_level,
       fields[4] AS selectable, fields[5] AS sort_sequence, source_file
FROM loaded_lines
WHERE is_lookup
