SELECT disorder, count(DISTINCT post_id) AS post_count,
    count(*) - count(DISTINCT post_id) AS repeat_count
FROM {{topic_mentions}}
GROUP BY disorder
