-- Whether a scan in the folder of the outer row's dataset was fetched under its file name.
EXISTS (
    SELECT 1 FROM scan_files
    WHERE regexp_extract(file_path, '^.*/') = 'data/' || folder || '/' || dataset_id || '/'
        AND starts_with(regexp_extract(file_path, '/[^/_]*_([^/]*)$', 1), file_name))
