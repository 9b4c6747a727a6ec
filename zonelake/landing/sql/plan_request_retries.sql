WITH attempts AS (
    SELECT *,
        CASE WHEN http_status IS NULL THEN 'no answer'
            WHEN http_status <> 200 THEN 'HTTP status ' || http_status
            WHEN body IS NULL THEN 'no body'
            WHEN endpoint <> 'article_link' AND NOT json_valid(body) THEN 'the body is not JSON'
        END AS problem,
        row_number() OVER newest_first AS age,
        count_if(problem IS NULL) OVER newest_first AS good_replies_since
    FROM (SELECT * FROM api_replies UNION ALL SELECT * FROM retry_replies)
    WINDOW newest_first AS (PARTITION BY endpoint, request ORDER BY fetched_at DESC, reply_id DESC)
), failing AS (
    SELECT endpoint, request, count(*) OVER (PARTITION BY endpoint, request) AS failed_attempts,
        fetched_at AS last_tried_at, http_status, problem
    FROM attempts
    WHERE good_replies_since = 0
    QUALIFY age = 1
)
SELECT *,
    CASE WHEN http_status // 100 = 4 AND http_status NOT IN (408, 429) THEN 'refused'
        WHEN failed_attempts >= 5 THEN 'exhausted'
        ELSE 'retry' END AS next_step,
    if(next_step = 'retry', last_tried_at + to_seconds(2 * failed_attempts), NULL) AS retry_at
FROM failing
