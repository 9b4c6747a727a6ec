WITH stored AS {{tag_datasets}},
sighted AS (
    SELECT *, {{compatible(lower(dataset_name))}} AS folded_name
    FROM {{latest_sightings}}
    WHERE regexp_full_match(dataset_id, 'ds\d{6}')
), updates AS (
    SELECT * FROM (SELECT *, {{disorder_in_name(folded_name)}} AS disorder FROM sighted)
    WHERE disorder IS NOT NULL
)
SELECT folder, dataset_id, updates.disorder, updates.dataset_name, updates.created_text,
    CASE WHEN stored.disorder IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM updates LEFT JOIN stored USING (folder, dataset_id)
UNION ALL
SELECT folder, dataset_id, disorder, dataset_name, created_text, 'kept'
FROM stored ANTI JOIN updates USING (folder, dataset_id)
