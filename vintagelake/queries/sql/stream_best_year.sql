-- uses: yearly_totals
SELECT DISTINCT ON (series_id) series_id, year, total, quarter_count
FROM yearly_totals
WHERE quarter_count > 0
ORDER BY series_id, total DESC, year DESC
