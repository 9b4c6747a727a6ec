WITH lists AS (
    SELECT *, json_extract(document, '$.data.datasets.edges[*]') AS edges
    FROM {{good_replies('dataset_catalog')}}
    WHERE request IN ('MRI', 'EEG')
), edges AS (
    SELECT *, unnest(edges) AS edge, generate_subscripts(edges, 1)::INTEGER AS list_pos FROM lists
)
SELECT reply_id, list_pos, fetched_at,
    CASE request WHEN 'MRI' THEN 'nii' ELSE 'eeg' END AS folder,
    edge ->> '$.node.id' AS dataset_id,
    edge ->> '$.node.created' AS created_text,
    edge ->> '$.node.metadata.datasetName' AS dataset_name,
    try_cast(json_extract(edge, '$.node.metadata.modalities') AS VARCHAR[]) AS modalities,
    edge ->> '$.node.metadata.studyDesign' AS study_design,
    edge ->> '$.node.metadata.studyDomain' AS study_domain,
    edge ->> '$.node.metadata.species' AS species
FROM edges
WHERE dataset_id IS NOT NULL
