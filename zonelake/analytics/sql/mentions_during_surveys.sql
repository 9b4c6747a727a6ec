WITH periods AS (
    SELECT start_date, end_date, avg(therapy) AS therapy_mean
    FROM {{clean_therapy}}
    GROUP BY start_date, end_date
)
SELECT start_date, end_date, disorder, count(*) AS mention_count, therapy_mean
FROM periods JOIN {{mentions(forum_posts)}}
    ON {{utc_date(created_utc)}} BETWEEN start_date AND end_date
GROUP BY start_date, end_date, disorder, therapy_mean
