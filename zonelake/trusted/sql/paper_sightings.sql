-- Every usable search hit with the stamp and keyword of its file.
SELECT * REPLACE (trim(paper_id, ' ') AS paper_id),
    regexp_extract(file_path, '(\d{8}_\d{6})\.json$', 1) AS stamp,
    regexp_extract(file_path, 'semantic_scholar_([^/]*?)_\d{8}[^/]*$', 1) AS encoded,
    coalesce(try(url_decode(encoded)), encoded) AS keyword
FROM scholar_papers
WHERE paper_id IS NOT NULL AND abstract IS NOT NULL
