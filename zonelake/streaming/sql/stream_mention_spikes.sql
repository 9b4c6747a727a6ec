WITH daily AS (
    SELECT disorder, {{utc_date(created_utc)}} AS post_date, count(*) AS mention_count
    FROM {{mentions(forum_posts)}}
    GROUP BY disorder, post_date
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(past.mention_count), 0)::BIGINT FROM daily AS past
        WHERE past.disorder = daily.disorder
            AND past.post_date BETWEEN daily.post_date - 7 AND daily.post_date - 1
    ) AS week_before_count
    FROM daily
)
SELECT * FROM compared WHERE mention_count >= 5 AND 7 * mention_count >= 2 * week_before_count
