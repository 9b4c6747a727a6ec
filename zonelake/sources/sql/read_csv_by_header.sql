WITH records AS (
    SELECT download_id, layout, header, unnest(records) AS cells FROM {{csv_downloads}}
)
SELECT download_id, nullif(COLUMNS(* EXCLUDE download_id), '')
FROM {{prevalence_columns(records)}}
