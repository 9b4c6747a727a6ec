WITH messages AS (
    SELECT *, epoch_us(arrived_at) / 1e6 - created_utc AS delay
    FROM topic_messages LEFT JOIN {{stream_archive_posts}} USING (message_id, arrived_at)
)
SELECT arrived_at::DATE AS arrival_date, count(*) AS message_count,
    count(*) - count(post_id) AS set_aside_count, count(*) FILTER (delay > 3600) AS late_count,
    max(delay) AS max_delay_sec
FROM messages
GROUP BY arrived_at::DATE
