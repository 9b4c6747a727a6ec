WITH prevalence AS (
    SELECT canonical, count(DISTINCT entity) AS entities, avg(percentage) AS mean_percentage
    FROM {{publish_prevalence_by_disorder}} JOIN disorder_terms ON term = disorder
    WHERE entity IS NOT NULL AND percentage IS NOT NULL
    GROUP BY canonical
), articles AS (
    SELECT canonical, count(DISTINCT (feed, paper_id)) AS articles
    FROM {{publish_articles_by_disorder}} JOIN disorder_terms ON term = disorder
    GROUP BY canonical
), datasets AS (
    SELECT canonical, count(*) FILTER (folder = 'nii') AS mri, count(*) FILTER (folder = 'eeg') AS eeg
    FROM {{publish_datasets_by_disorder}} JOIN disorder_terms ON term = disorder
    GROUP BY canonical
), forum AS (
    SELECT disorder AS canonical, mention_count FROM {{mention_leaderboard}}
)
SELECT canonical AS disorder, coalesce(entities, 0) AS entity_count, mean_percentage,
    coalesce(articles, 0) AS article_count, coalesce(mri, 0) AS mri_dataset_count,
    coalesce(eeg, 0) AS eeg_dataset_count, coalesce(mention_count, 0) AS mention_count
FROM (SELECT DISTINCT canonical FROM disorder_terms)
LEFT JOIN prevalence USING (canonical)
LEFT JOIN articles USING (canonical)
LEFT JOIN datasets USING (canonical)
LEFT JOIN forum USING (canonical)
