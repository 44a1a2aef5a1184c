-- uses: newest_releases
SELECT series_id, year, period, value, footnote_codes FROM newest_releases WHERE dataset = 'all_data'
