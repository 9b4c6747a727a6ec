SELECT canonical AS disorder, row_number() OVER (ORDER BY canonical)::INTEGER AS list_pos
FROM disorder_terms
WHERE lower(term) IN (SELECT lower(label) FROM {{list_published_labels}})
GROUP BY canonical
