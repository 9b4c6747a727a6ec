SELECT canonical AS disorder, entity,
    row_number() OVER (
        PARTITION BY canonical, entity
        ORDER BY year NULLS LAST, term, source_file, percentage NULLS LAST)::INTEGER AS point_no,
    year, term AS label, source_file, percentage
FROM {{publish_prevalence_by_disorder}} JOIN disorder_terms ON term = disorder
WHERE entity IS NOT NULL
