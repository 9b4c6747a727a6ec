SELECT canonical AS disorder,
    row_number() OVER (PARTITION BY canonical ORDER BY count(*) DESC, author)::INTEGER AS list_pos,
    author, count(*) AS paper_count, min(year) AS first_year, max(year) AS last_year
FROM {{authorships}} JOIN disorder_terms ON term = lower(disorders)
GROUP BY canonical, author
QUALIFY list_pos <= 10
