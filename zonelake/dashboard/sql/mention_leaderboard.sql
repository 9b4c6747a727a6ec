SELECT disorder, count(*) AS mention_count,
    row_number() OVER (ORDER BY count(*) DESC, disorder)::INTEGER AS list_pos
FROM {{mentions(forum_posts)}}
GROUP BY disorder
