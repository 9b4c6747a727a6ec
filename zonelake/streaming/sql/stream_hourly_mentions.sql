SELECT date_trunc('hour', make_timestamp(floor(created_utc)::BIGINT * 1000000)) AS hour_start,
    disorder, count(*) AS mention_count
FROM {{mentions(forum_posts)}}
GROUP BY hour_start, disorder
