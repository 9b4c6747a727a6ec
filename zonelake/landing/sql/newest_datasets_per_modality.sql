SELECT folder,
    row_number() OVER (
        PARTITION BY folder ORDER BY created_text DESC NULLS LAST, dataset_id)::INTEGER AS newest_pos,
    dataset_id, created_text, dataset_name
FROM {{latest_sightings}}
QUALIFY newest_pos <= 20
