SELECT canonical AS disorder, year, count(*) AS article_count
FROM {{publish_articles_by_disorder}} JOIN disorder_terms ON term = disorder
WHERE year IS NOT NULL
GROUP BY canonical, year
