WITH lists AS (
    SELECT *, json_extract(document, '$.data[*]') AS hits FROM {{good_replies('paper_search')}}
), hits AS (
    SELECT *, unnest(hits) AS hit, generate_subscripts(hits, 1)::INTEGER AS list_pos FROM lists
)
SELECT reply_id, list_pos, request AS keyword,
    if(json_exists(hit, 'paperId'), hit ->> 'paperId', 'No ID available') AS paper_id,
    if(json_exists(hit, 'title'), hit ->> 'title', 'No title available') AS title,
    if(json_exists(hit, 'publicationDate'), hit ->> 'publicationDate',
        'No publicationDate available') AS publication_date,
    coalesce(list_aggregate(json_extract_string(hit, '$.authors[*].name'), 'string_agg', ', '),
        '') AS authors,
    if(json_exists(hit, 'abstract'), hit ->> 'abstract', 'No abstract available') AS abstract,
    'data/json/semantic_scholar/semantic_scholar_' || request
        || strftime(fetched_at, '_%Y%m%d_%H%M%S.json') AS object_key
FROM hits
WHERE json_type(hit) = 'OBJECT'
