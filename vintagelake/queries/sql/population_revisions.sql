-- uses: sound_snapshot_records
SELECT nation_id, year, arg_min(population, stamp) AS first_population, min(stamp) AS first_stamp,
       arg_max(population, stamp) AS population, max(stamp) AS stamp,
       100 * (arg_max(population, stamp) - arg_min(population, stamp))::DOUBLE / arg_min(population, stamp)
           AS change_pct
FROM (
    SELECT nation_id, year, stamp, max(population) AS population
    FROM sound_snapshot_records
    WHERE nation_id IS NOT NULL AND year IS NOT NULL AND population > 0 AND stamp IS NOT NULL
    GROUP BY ALL
)
GROUP BY nation_id, year
HAVING change_pct != 0
