WITH lists AS (
    SELECT request AS dataset_id, json_extract_string(document, '$.tree[*].path') AS paths
    FROM {{good_replies('file_tree')}}
    WHERE is_newest
), paths AS (
    SELECT dataset_id, unnest(paths) AS repo_path, generate_subscripts(paths, 1) AS list_pos
    FROM lists
)
SELECT dataset_id,
    CASE WHEN contains(repo_path, '/anat/') AND regexp_matches(repo_path, 'T[12]w\.nii\.gz$')
            THEN 'nii'
        WHEN regexp_matches(lower(repo_path), '\.(edf|bdf|set|vhdr|vmrk|eeg|mat)$')
            THEN 'eeg' END AS folder,
    split_part(repo_path, '/', 1) AS subject, repo_path,
    string_split(repo_path, '/')[-1] AS file_name
FROM paths
WHERE folder IS NOT NULL AND NOT starts_with(repo_path, 'derivatives/')
QUALIFY row_number() OVER (PARTITION BY dataset_id, folder, subject ORDER BY list_pos) = 1
