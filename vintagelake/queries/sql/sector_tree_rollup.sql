-- uses: silver_lookups, silver_series
WITH RECURSIVE nodes AS (
    SELECT code, display_level, row_number() OVER (ORDER BY sort_sequence, code) AS place,
           (SELECT count(*) FROM silver_series WHERE series_id[4:7] = code) AS own_series
    FROM silver_lookups
    WHERE kind = 'sector' AND display_level IS NOT NULL AND sort_sequence IS NOT NULL
),
parents AS (
    SELECT *, (SELECT arg_max(code, place) FROM nodes
               WHERE place < child.place AND display_level < child.display_level) AS parent_code
    FROM nodes AS child
),
lineage AS (
    SELECT code, code AS ancestor, 0 AS steps, own_series FROM nodes
    UNION ALL
    SELECT lineage.code, parent_code, steps + 1, lineage.own_series
    FROM lineage JOIN parents ON parents.code = ancestor
    WHERE parent_code IS NOT NULL
)
SELECT code AS sector_code, parent_code, root_code, depth, own_series, total_series
FROM parents
JOIN (SELECT code, arg_max(ancestor, steps) AS root_code, max(steps) AS depth FROM lineage GROUP BY ALL) USING (code)
JOIN (SELECT ancestor AS code, sum(own_series)::BIGINT AS total_series FROM lineage GROUP BY ALL) USING (code)
