-- uses: yearly_totals
SELECT series_id, year, annual_average AS annual_value, round((q01 + q02 + q03 + q04) / 4, 6) AS quarter_mean,
       round(annual_average - (q01 + q02 + q03 + q04) / 4, 6) AS gap
FROM yearly_totals
WHERE series_id LIKE '%3' AND abs(gap) > 0.01
