-- uses: sound_snapshot_records
SELECT level, unnest(rules) AS rule, checked, unnest(counts) AS violations
FROM (
    SELECT 'snapshot' AS level, ['no_rescued_data', 'has_data', 'expected_columns'] AS rules, count(*) AS checked,
           [count(*) FILTER (NOT fits), count(*) FILTER (NOT has_data), count(*) FILTER (NOT good_columns)] AS counts
    FROM checked_snapshots
    UNION ALL
    SELECT 'record', ['nation_id_not_null', 'year_not_null', 'population_positive'], count(*),
           [count(*) - count(nation_id), count(*) - count(year), count(*) - count(*) FILTER (population > 0)]
    FROM sound_snapshot_records
)
