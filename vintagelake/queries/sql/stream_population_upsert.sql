-- uses: sound_snapshot_records
SELECT DISTINCT ON (nation_id, year) nation_id, year, nation, population, stamp
FROM sound_snapshot_records
WHERE nation_id IS NOT NULL AND year IS NOT NULL AND population > 0
ORDER BY nation_id, year, stamp DESC NULLS LAST, population DESC, nation DESC NULLS LAST
