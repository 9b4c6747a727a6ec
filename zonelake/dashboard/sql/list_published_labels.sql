WITH labels(published_table, label) AS (
    SELECT 'prevalence', disorder FROM {{publish_prevalence_by_disorder}}
    UNION ALL
    SELECT 'articles', disorder FROM {{publish_articles_by_disorder}}
    UNION ALL
    SELECT folder, disorder FROM {{publish_datasets_by_disorder}}
)
SELECT published_table, label, count(*) AS row_count, canonical
FROM labels LEFT JOIN disorder_terms ON term = label
WHERE label IS NOT NULL
GROUP BY published_table, label, canonical
