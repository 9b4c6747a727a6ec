SELECT post_id, title, selftext, created_utc, author, url,
    {{utc_date(created_utc)}} AS created_date,
    count(*) OVER post AS delivery_count,
    min(received_at) OVER post AS first_received_at,
    max(received_at) OVER post AS last_received_at
FROM forum_posts
WINDOW post AS (PARTITION BY post_id)
QUALIFY row_number() OVER (
    PARTITION BY post_id
    ORDER BY received_at DESC, selftext DESC, title DESC, author DESC, url DESC,
        created_utc DESC) = 1
