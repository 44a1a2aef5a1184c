-- uses: checked_series
SELECT DISTINCT ON (series_id) * EXCLUDE (stamp)
FROM (
    SELECT * REPLACE (
        nullif(base_year, '-') AS base_year,
        if(begin_year ~ '^[+-]?\d+$', try_cast(begin_year AS INTEGER), NULL) AS begin_year,
        if(end_year ~ '^[+-]?\d+$', try_cast(end_year AS INTEGER), NULL) AS end_year)
    FROM (
        SELECT stamp, trim(COLUMNS('^(series_id|seasonal|.*_codes?|.*_year|.*_period)$'), ' ')
        FROM checked_series
        WHERE fits AND good_id AND good_measure
    )
)
ORDER BY stamp DESC NULLS LAST, COLUMNS(* EXCLUDE (stamp)) DESC NULLS LAST
