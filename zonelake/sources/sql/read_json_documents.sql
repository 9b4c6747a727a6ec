WITH documents AS (
    SELECT download_id, try_cast(try(decode(payload)) AS JSON) AS document
    FROM downloads
    WHERE suffix(url, '.json')
), papers AS (
    SELECT download_id, unnest(CASE json_type(document)
        WHEN 'ARRAY' THEN json_extract(document, '$[*]') ELSE [document] END) AS paper
    FROM documents
)
SELECT download_id, paper ->> 'paperId' AS paper_id, paper ->> 'title' AS title,
    paper ->> 'authors' AS authors, try_cast(paper ->> 'year' AS INTEGER) AS year
FROM papers
WHERE json_type(paper) = 'OBJECT'
