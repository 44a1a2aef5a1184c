-- The winning row of each observation in each of the two tables.
-- uses: releases
SELECT *, count(*) OVER (PARTITION BY dataset, series_id, year, period) AS rows_seen
FROM releases
QUALIFY 1 = row_number() OVER (
    PARTITION BY dataset, series_id, year, period
    ORDER BY stamp DESC NULLS LAST, value DESC, footnote_codes DESC NULLS LAST)
