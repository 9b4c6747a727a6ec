-- Whether anything is landed in the folder of the outer row's dataset.
EXISTS (
    SELECT 1
    FROM (SELECT file_path FROM dataset_records UNION ALL SELECT file_path FROM scan_files)
    WHERE starts_with(file_path, 'data/' || folder || '/' || dataset_id || '/'))
