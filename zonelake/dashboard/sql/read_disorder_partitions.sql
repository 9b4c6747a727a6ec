SELECT disorder AS label, feed, paper_id, title, year
FROM {{publish_articles_by_disorder}} JOIN disorder_terms ON term = disorder
WHERE canonical = 'substance abuse'
