SELECT 'scholar' AS feed, * FROM {{clean_scholar_papers}}
UNION ALL BY NAME
SELECT 'pmc' AS feed, * FROM {{clean_pmc_articles}}
