WITH placed AS (
    SELECT *, {{compatible(lower(dataset_name))}} AS folded_name
    FROM dataset_records
    WHERE regexp_full_match(file_path, 'data/(eeg|nii)/ds\d{6}/ds[^/]*_metadata\.json')
), tagged AS (
    SELECT split_part(file_path, '/', 2) AS folder, split_part(file_path, '/', 3) AS dataset_id,
        {{disorder_in_name(folded_name)}} AS disorder,
        placed.dataset_id AS record_id, * EXCLUDE (dataset_id, folded_name)
    FROM placed
)
SELECT * FROM tagged WHERE disorder IS NOT NULL
