-- Each post of a relation once for every disorder that it mentions.
SELECT * EXCLUDE terms, list_filter(terms, lambda term:
    contains(lower(coalesce(title, '') || ' ' || coalesce(selftext, '')), term)) AS matched_terms
FROM $1 JOIN (
    SELECT canonical AS disorder, list(term ORDER BY term) AS terms
    FROM disorder_terms WHERE in_stream GROUP BY canonical
) ON list_bool_or(list_transform(terms, lambda term:
    contains(lower(coalesce(title, '') || ' ' || coalesce(selftext, '')), term)))
