SELECT folder, dataset_id,
    'data/' || folder || '/' || dataset_id || '/' || dataset_id || '_metadata.json' AS object_key,
    created_text, dataset_name, modalities, study_design, study_domain, species
FROM {{flatten_dataset_catalog}}
WHERE NOT {{is_started}}
QUALIFY row_number() OVER (
    PARTITION BY folder, dataset_id ORDER BY fetched_at, reply_id, list_pos) = 1
