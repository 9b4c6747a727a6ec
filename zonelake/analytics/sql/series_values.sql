WITH latest AS {{upsert_prevalence_releases}}
SELECT entity, entity_code, disorder, year, percentage
FROM {{unpivoted(latest)}}
WHERE percentage IS NOT NULL
