SELECT request AS pmc_id, regexp_extract(body, '(?s)ftp://.*?\.tar\.gz') AS archive_url
FROM {{good_replies('article_link')}}
WHERE is_newest AND archive_url <> '' AND request IN (
    SELECT unnest(json_extract_string(document, '$.esearchresult.idlist[*]'))
    FROM {{good_replies('article_search')}})
