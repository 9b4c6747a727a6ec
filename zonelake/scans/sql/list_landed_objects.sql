SELECT split_part(file_path, '/', 2) AS folder, split_part(file_path, '/', 3) AS dataset,
    if(suffix(file_path, '.nii.gz'), 'nii.gz',
        regexp_extract(file_path, '\.([^./]*)$', 1)) AS extension,
    count(*) AS file_count,
    count(*) FILTER (size_bytes = 0) AS empty_count,
    sum(size_bytes)::BIGINT AS total_bytes,
    count(DISTINCT nullif({{subject_label(file_path)}}, '')) AS subject_count,
    max(modified_at) AS last_modified_at
FROM scan_files
WHERE regexp_full_match(file_path, 'data(/[^/]+){3}')
GROUP BY folder, dataset, extension
