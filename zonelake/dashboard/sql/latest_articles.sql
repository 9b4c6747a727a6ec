SELECT canonical AS disorder,
    row_number() OVER (
        PARTITION BY canonical ORDER BY year DESC NULLS LAST, paper_id, feed)::INTEGER AS list_pos,
    feed, paper_id,
    array_to_string(
        list_transform(string_split(title, ' '), lambda word: upper(word[:1]) || lower(word[2:])),
        ' ') AS display_title,
    coalesce(year::VARCHAR, 'n.d.') AS display_year,
    count(*) OVER (PARTITION BY canonical) AS article_count
FROM {{publish_articles_by_disorder}} JOIN disorder_terms ON term = disorder
QUALIFY list_pos <= 5
