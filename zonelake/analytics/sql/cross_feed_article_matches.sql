SELECT pmc.paper_id AS pmc_paper_id, scholar.paper_id AS scholar_paper_id, title,
    pmc.year AS pmc_year, scholar.year AS scholar_year
FROM {{clean_pmc_articles}} AS pmc JOIN {{clean_scholar_papers}} AS scholar USING (title)
WHERE title NOT IN ('', 'no title', 'no title available')
    AND (pmc.year IS NULL OR scholar.year IS NULL OR abs(pmc.year - scholar.year) <= 1)
