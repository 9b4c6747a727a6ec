SELECT * EXCLUDE disorders
FROM {{clean_scholar_papers}}
JOIN (
    SELECT paper_id,
        list_sort(list_distinct(list(nullif(lower(keyword), '')))) AS labels,
        count(DISTINCT file_path) AS file_count
    FROM {{paper_sightings}}
    GROUP BY paper_id
) USING (paper_id)
