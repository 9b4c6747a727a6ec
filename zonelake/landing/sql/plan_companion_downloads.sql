WITH listed AS (
    SELECT request AS dataset_id, unnest(json_extract_string(document, '$.tree[*].path')) AS other
    FROM {{good_replies('file_tree')}}
    WHERE is_newest
), companions AS (
    SELECT DISTINCT dataset_id, folder, subject, other AS repo_path,
        string_split(other, '/')[-1] AS file_name
    FROM {{chosen_files}} AS chosen JOIN listed USING (dataset_id)
    WHERE other <> chosen.repo_path
        AND nullif(regexp_extract(other, '(?i)^(.*\.)(vhdr|eeg|vmrk)$', 1), '')
            = regexp_extract(chosen.repo_path, '(?i)^(.*\.)(vhdr|eeg|vmrk)$', 1)
)
SELECT * FROM companions WHERE {{is_started}} AND NOT {{is_fetched}}
