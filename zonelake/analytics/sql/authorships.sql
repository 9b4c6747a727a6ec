SELECT DISTINCT * FROM (
    SELECT paper_id, year, disorders, trim(unnest(string_split(authors, ',')), ' ') AS author
    FROM {{clean_scholar_papers}})
WHERE author <> ''
