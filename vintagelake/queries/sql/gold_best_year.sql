-- uses: series_labels, stream_best_year
SELECT series_labels.*, year, total FROM series_labels JOIN stream_best_year USING (series_id)
