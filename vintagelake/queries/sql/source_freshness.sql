-- uses: setup_layers
SELECT file_name, last_modified, (DATE '2026-07-01' - last_modified::DATE)::INTEGER AS age_days,
       CASE WHEN age_days IS NULL THEN 'unknown' WHEN age_days > 92 THEN 'stale' ELSE 'fresh' END AS status
FROM setup_layers
