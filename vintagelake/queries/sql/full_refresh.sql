-- uses: loaded_releases
SELECT DISTINCT ON (series_id, year, period) series_id, year, period, value, footnote_codes
FROM loaded_releases
ORDER BY series_id, year, period, stamp DESC, value DESC, footnote_codes DESC NULLS LAST
