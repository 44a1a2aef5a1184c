-- uses: newest_releases
SELECT series_id, year, period, value, stamp, rows_seen FROM newest_releases WHERE dataset = 'current_data'
