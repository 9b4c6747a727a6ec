SELECT * FROM {{chosen_files}}
WHERE dataset_id IN (SELECT dataset_id FROM {{ingest_dataset_metadata}})
