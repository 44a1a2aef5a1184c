-- uses: yearly_totals, series_labels
SELECT measure_code, duration_code, year, (row_number() OVER ranking)::INTEGER AS "position", series_id, total,
       measure_text, sector_name
FROM yearly_totals JOIN series_labels USING (series_id)
WHERE quarter_count = 4
WINDOW ranking AS (PARTITION BY measure_code, duration_code, year ORDER BY total DESC, series_id)
QUALIFY "position" <= 3
