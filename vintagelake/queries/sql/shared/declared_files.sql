-- The ten tab-delimited datasets: their file, their header and the form of their first field.
SELECT dataset, file_type, string_split(names, ',') AS header, first_field,
       dataset NOT LIKE '%data' AND dataset != 'series' AS is_lookup
FROM (VALUES
    ('all_data', 'pr.data.1.AllData', 'series_id,year,period,value,footnote_codes', 'PR[SU]\d{8}'),
    ('current_data', 'pr.data.0.Current', 'series_id,year,period,value,footnote_codes', 'PR[SU]\d{8}'),
    ('series', 'pr.series', 'series_id,sector_code,class_code,measure_code,duration_code,seasonal,base_year,'
        || 'footnote_codes,begin_year,begin_period,end_year,end_period', 'PR[SU]\d{8}'),
    ('class', 'pr.class', 'class_code,class_text,display_level,selectable,sort_sequence', '\d'),
    ('measure', 'pr.measure', 'measure_code,measure_text,display_level,selectable,sort_sequence', '\d\d'),
    ('sector', 'pr.sector', 'sector_code,sector_name,display_level,selectable,sort_sequence', '\d{4}'),
    ('duration', 'pr.duration', 'duration_code,duration_text,display_level,selectable,sort_sequence', '\d'),
    ('period', 'pr.period', 'period,period_abbr,period_name', 'Q0[1-5]'),
    ('seasonal', 'pr.seasonal', 'seasonal_code,seasonal_text', '[SU]'),
    ('footnote', 'pr.footnote', 'footnote_code,footnote_text', '[A-Z]')
) AS files(dataset, file_type, names, first_field)
