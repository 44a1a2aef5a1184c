-- uses: stream_best_year, inflated_best_years
SELECT series_id, sound.year AS best_year, sound.total, inflated.year AS inflated_year, inflated.total AS inflated_total
FROM stream_best_year AS sound JOIN inflated_best_years AS inflated USING (series_id)
WHERE sound.year != inflated.year
