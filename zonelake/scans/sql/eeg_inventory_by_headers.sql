-- The EEG inventory without the verdicts on MAT containers, which SQL cannot decode.
WITH files AS (
    SELECT file_path, split_part(file_path, '/', 4) AS file_name,
        split_part(file_path, '/', 3) AS dataset, {{subject_label(file_path)}} AS subject_id
    FROM scan_files
    WHERE regexp_full_match(file_path, 'data/eeg/[^/]+/[^/]*\.(edf|bdf|vhdr|eeg|set|mat)')
), verdicts AS (
    SELECT * FROM {{validate_edf_headers}}
    UNION ALL
    SELECT * EXCLUDE data_path FROM {{validate_vhdr_recordings}}
), studies AS (
    SELECT dataset_id AS dataset, created_text AS metadata_date, dataset_name,
        modalities[1] AS modality, study_design, study_domain, species
    FROM dataset_records
    WHERE starts_with(file_path, 'data/eeg/')
    QUALIFY file_path = max(file_path) OVER (PARTITION BY dataset_id)
)
SELECT files.*, coalesce(verdicts.is_valid, false) AS is_valid,
    sampling_rate, channel_count, duration_sec,
    if(verdicts.is_valid IS NULL, 'unsupported format', error_msg) AS error_msg,
    studies.* EXCLUDE dataset
FROM files LEFT JOIN verdicts USING (file_path) LEFT JOIN studies USING (dataset)
