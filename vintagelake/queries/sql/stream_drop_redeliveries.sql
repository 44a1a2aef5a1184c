SELECT DISTINCT source_file, series_id, year, period, value, footnote_codes, _rescued_data FROM current_data
