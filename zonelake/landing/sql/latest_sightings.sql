SELECT * FROM {{flatten_dataset_catalog}}
QUALIFY row_number() OVER (
    PARTITION BY folder, dataset_id ORDER BY fetched_at DESC, reply_id DESC, list_pos DESC) = 1
