-- uses: sound_snapshot_records, loaded_records
SELECT nation_id, year, coalesce(arg_min(NOT good, place) FILTER (early), false) AS blocked_first,
       arg_min(NOT good, place) AS blocked_second, count(*) FILTER (NOT good) AS set_aside,
       arg_min(population, place) FILTER (good) AS population
FROM (
    SELECT *, coalesce(nation_id IS NOT NULL AND year IS NOT NULL AND population > 0, false) AS good,
           row_number() OVER (ORDER BY stamp DESC NULLS LAST, population DESC NULLS LAST) AS place
    FROM (
        SELECT nation_id, year, population, stamp, true AS early FROM sound_snapshot_records
        UNION ALL
        SELECT nation_id, year, population, stamp, false FROM loaded_records
    )
)
GROUP BY nation_id, year
