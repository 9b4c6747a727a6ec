WITH messages AS (
    SELECT *, try_cast(try(decode(payload)) AS JSON) AS post FROM topic_messages
)
SELECT message_id, post ->> 'id' AS post_id, post ->> 'title' AS title,
    post ->> 'selftext' AS selftext,
    CASE WHEN json_type(post, '$.created_utc') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (post ->> 'created_utc')::DOUBLE END AS created_utc,
    post ->> 'author' AS author, post ->> 'url' AS url, arrived_at, arrived_at::DATE AS arrival_date
FROM messages
WHERE json_type(post, '$.id') = 'VARCHAR'
