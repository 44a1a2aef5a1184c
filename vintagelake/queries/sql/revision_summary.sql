-- uses: version_values
SELECT series_id, count(*) AS key_count, count(size) AS compared, count(*) FILTER (size > 0) AS revised,
       avg(size) AS mean_abs_revision, max(size) AS max_abs_revision
FROM (
    SELECT series_id, if(count(*) > 1, abs(round(arg_max(value, stamp) - arg_min(value, stamp), 6)), NULL) AS size
    FROM (SELECT series_id, year, period, stamp, max(value) AS value FROM version_values GROUP BY ALL)
    GROUP BY series_id, year, period
)
GROUP BY series_id
