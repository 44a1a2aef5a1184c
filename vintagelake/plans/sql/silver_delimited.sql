-- One cleaned row per key, from the newest version; among equally new rows the greatest wins.
WITH cleaned AS (
    SELECT try_to_timestamp(regexp_substr(source_file, r'_\d{8}_\d{6}\z') || 'Z', '_yyyyMMdd_HHmmssX') AS stamp,
           $cleaned
    FROM bronze_$name
)
SELECT newest.* EXCEPT (stamp)
FROM (SELECT max(struct(stamp, $columns)) AS newest FROM cleaned GROUP BY $key)
