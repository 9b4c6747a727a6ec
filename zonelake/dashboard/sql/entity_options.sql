SELECT canonical AS disorder, entity,
    row_number() OVER (PARTITION BY canonical ORDER BY entity)::INTEGER AS list_pos
FROM {{publish_prevalence_by_disorder}} JOIN disorder_terms ON term = disorder
WHERE entity IS NOT NULL
GROUP BY canonical, entity
