WITH classified AS (
    SELECT downloads.*, regexp_replace(hex(payload[:100]), '..', '\0 ', 'g') AS head, CASE
        WHEN suffix(url, '.nii.gz') THEN 'NII'
        WHEN regexp_matches(url, '\.(edf|bdf|set|vhdr|vmrk|eeg|mat)$') THEN 'EEG'
        WHEN regexp_matches(content_type, '(application|text)/json') THEN 'JSON'
        WHEN regexp_matches(content_type, '(application|text)/csv') THEN 'CSV'
        WHEN contains(content_type, 'application/octet-stream') THEN CASE
            -- The bytes of EDF, then those of NRRD and NiFTI.
            WHEN contains(head, '45 44 46') THEN 'EEG'
            WHEN contains(head, '4E 52 52 44') OR contains(head, '4E 69 46 54 49') THEN 'NII'
            ELSE 'Unknown Binary' END
        WHEN contains(content_type, 'text/plain') THEN
            CASE WHEN layout = 'unreadable' THEN 'Plain Text' ELSE 'CSV' END
        END AS source_type
    FROM downloads JOIN {{parsed_csv}} USING (download_id, url)
), stored_as(source_type, extension, mime_type) AS (
    VALUES ('NII', '.nii.gz', 'application/gzip'), ('EEG', NULL, 'application/octet-stream'),
        ('JSON', '.json', 'application/json'), ('CSV', '.csv', 'text/csv'),
        ('Plain Text', '.txt', 'text/plain'), ('Unknown Binary', '.bin', 'application/octet-stream')
)
SELECT download_id, source_type,
    'data/' || lower(source_type) || '/' || coalesce(nullif(dataset_id, '') || '/', '')
        || source_name || '_' || file_name || strftime(fetched_at, '_%Y%m%d_%H%M%S')
        || coalesce(extension, regexp_extract(file_name, '\.[^.]*$')) AS object_key,
    mime_type, octet_length(payload) AS size_bytes
FROM classified JOIN stored_as USING (source_type)
