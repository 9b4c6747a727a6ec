WITH new_files AS (
    SELECT object_key, layout, header, records
    FROM {{land_downloads}} JOIN {{parsed_csv}} USING (download_id)
    WHERE source_type = 'CSV'
    QUALIFY download_id = max(download_id) OVER (PARTITION BY object_key)
), new_cells AS (
    SELECT DISTINCT object_key AS download_id, layout, header,
        list_transform(list_resize(cells, len(header)), lambda cell: {{present(cell)}}) AS cells
    FROM (SELECT object_key, layout, header, unnest(records) AS cells FROM new_files)
), new_records AS (
    SELECT download_id AS source_file, * EXCLUDE download_id FROM {{prevalence_columns(new_cells)}}
), enlarged AS (
    SELECT * FROM {{clean_prevalence}} WHERE source_file NOT IN (SELECT object_key FROM new_files)
    UNION ALL
    SELECT * FROM {{typed_prevalence(new_records)}}
)
SELECT canonical AS disorder, entity,
    row_number() OVER (
        PARTITION BY canonical, entity
        ORDER BY year NULLS LAST, term, source_file, percentage NULLS LAST)::INTEGER AS point_no,
    year, term AS label, source_file, percentage,
    source_file IN (SELECT object_key FROM new_files) AS is_new
FROM {{unpivoted(enlarged)}} JOIN disorder_terms ON term = disorder
WHERE entity IS NOT NULL
