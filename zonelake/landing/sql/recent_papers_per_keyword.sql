WITH recent AS (
    SELECT *, fetched_at::DATE AS search_date, try_cast(publication_date AS DATE) AS published_on
    FROM {{ingest_scholar_papers}} JOIN api_replies USING (reply_id)
    WHERE regexp_full_match(publication_date, '\d{4}-\d\d-\d\d') AND paper_id <> 'No ID available'
        AND published_on BETWEEN search_date - 7 AND search_date
    QUALIFY row_number() OVER (
        PARTITION BY keyword, search_date, paper_id ORDER BY fetched_at, reply_id, list_pos) = 1
)
SELECT keyword, search_date,
    row_number() OVER (
        PARTITION BY keyword, search_date ORDER BY fetched_at, reply_id, list_pos)::INTEGER AS hit_no,
    paper_id, title, published_on
FROM recent
QUALIFY hit_no <= 10
