WITH moments AS (
    SELECT author, created_utc, count(*) AS posts,
        created_utc - lag(created_utc) OVER (PARTITION BY author ORDER BY created_utc) AS pause
    FROM forum_posts
    WHERE author IS NOT NULL
    GROUP BY author, created_utc
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > 1800) OVER (PARTITION BY author ORDER BY created_utc) AS session_no
    FROM moments
)
SELECT author, make_timestamp((min(created_utc) * 1e6)::BIGINT) AS first_post_at,
    make_timestamp((max(created_utc) * 1e6)::BIGINT) AS last_post_at, sum(posts)::BIGINT AS post_count
FROM numbered
GROUP BY author, session_no
