WITH posts AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM forum_posts),
tagged AS (
    SELECT row_no, disorder, count(*) OVER (PARTITION BY disorder) AS total
    FROM {{mentions(posts)}}
)
SELECT a.disorder AS disorder_a, b.disorder AS disorder_b, count(*) AS both_count,
    a.total AS a_count, b.total AS b_count,
    count(*) * (SELECT count(*) FROM forum_posts) / (a.total * b.total) AS lift
FROM tagged AS a JOIN tagged AS b ON a.row_no = b.row_no AND a.disorder < b.disorder
GROUP BY a.disorder, b.disorder, a.total, b.total
