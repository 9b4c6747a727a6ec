SELECT folder, dataset_id, canonical AS disorder, dataset_name, species,
    coalesce(list_aggregate(modalities, 'string_agg', ', '), '') AS modality_list,
    study_design, study_domain, coalesce(created_text[:10], '') AS created_day,
    count(*) OVER (PARTITION BY canonical) AS dataset_count
FROM {{publish_datasets_by_disorder}} JOIN disorder_terms ON term = disorder
