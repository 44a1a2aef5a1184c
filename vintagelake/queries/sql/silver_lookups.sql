-- uses: checked_lookups
SELECT DISTINCT ON (kind, code) * EXCLUDE (stamp)
FROM (
    SELECT stamp, kind, trim(code, ' ') AS code, trim(label, ' ') AS label, trim(abbr, ' ') AS abbr,
           if(display_level ~ '^ *[+-]?\d+ *$', try_cast(display_level AS INTEGER), NULL) AS display_level,
           trim(selectable, ' ') AS selectable,
           if(sort_sequence ~ '^ *[+-]?\d+ *$', try_cast(sort_sequence AS INTEGER), NULL) AS sort_sequence
    FROM checked_lookups
    WHERE fits AND good_code
)
ORDER BY stamp DESC NULLS LAST, COLUMNS(* EXCLUDE (stamp)) DESC NULLS LAST
