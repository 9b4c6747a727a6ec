WITH files AS {{csv_downloads}},
records AS (
    SELECT DISTINCT download_id, layout, header,
        list_transform(list_resize(cells, len(header)), lambda cell: {{present(cell)}}) AS cells
    FROM (SELECT download_id, layout, header, unnest(records) AS cells FROM files)
), prevalence_records AS (
    SELECT download_id AS source_file, * EXCLUDE download_id
    FROM {{prevalence_columns(records)}}
), therapy_records AS (
    SELECT download_id AS source_file,
        cells[list_position(header, 'State')] AS state_name,
        cells[list_position(header, 'Period')] AS period_text,
        cells[list_position(header, 'Start')] AS start_text,
        cells[list_position(header, 'End')] AS end_text,
        cells[list_position(header, 'Therapy')] AS therapy
    FROM records
    WHERE layout = 'therapy'
), kept AS (
    SELECT source_file FROM {{typed_prevalence(prevalence_records)}}
    UNION ALL
    SELECT source_file FROM {{typed_therapy(therapy_records)}}
)
SELECT download_id, layout,
    CASE WHEN layout <> 'unreadable' THEN len(records) END AS rows_read,
    (SELECT count(*) FROM kept WHERE source_file = download_id) AS rows_kept
FROM files
