-- The records, valid or not, of the snapshots that keep all their rules.
-- uses: checked_snapshots, population_records
SELECT population_records.*, stamp
FROM population_records JOIN checked_snapshots USING (source_file)
WHERE fits AND has_data AND good_columns
