-- uses: checked_lookups, silver_series
WITH per_stamp AS (
    SELECT kind, trim(code, ' ') AS tidy_code, stamp, max(trim(label, ' ')) AS text
    FROM checked_lookups
    WHERE fits AND good_code AND stamp IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT kind, tidy_code AS code, stamp AS changed_at, lag(text) OVER own AS previous_label, text AS label
    FROM per_stamp
    WINDOW own AS (PARTITION BY kind, tidy_code ORDER BY stamp)
    QUALIFY row_number() OVER own > 1 AND text IS DISTINCT FROM previous_label
)
SELECT *, (
    SELECT count(*) FROM silver_series
    WHERE code = CASE kind WHEN 'seasonal' THEN series_id[3] WHEN 'sector' THEN series_id[4:7]
                           WHEN 'class' THEN series_id[8] WHEN 'measure' THEN series_id[9:10]
                           WHEN 'duration' THEN series_id[11] END
) AS series_count
FROM changes
