-- uses: series_labels, inflated_best_years
SELECT series_labels.*, year, total FROM series_labels JOIN inflated_best_years USING (series_id)
