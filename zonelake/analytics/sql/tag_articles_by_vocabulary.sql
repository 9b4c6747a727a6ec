WITH found AS (
    SELECT feed, paper_id, canonical, list(term ORDER BY term) AS matched_terms,
        list_transform(string_split(any_value(disorders), ','),
            lambda label: lower(trim(label, ' '))) AS labels
    FROM {{all_articles}} JOIN disorder_terms ON contains(title || ' ' || abstract, term)
    GROUP BY feed, paper_id, canonical
)
SELECT feed, paper_id, canonical AS disorder, matched_terms,
    bool_or(term IN labels) AS already_labelled
FROM found JOIN disorder_terms USING (canonical)
GROUP BY feed, paper_id, canonical, matched_terms
