-- The best-ranked term that a dataset's name holds as a whole word.
SELECT term FROM disorder_terms
WHERE tag_rank IS NOT NULL
    AND regexp_matches($1, '(^|[^\pL\pN_])' || regexp_escape(term) || '([^\pL\pN_]|$)')
ORDER BY tag_rank, term
LIMIT 1
