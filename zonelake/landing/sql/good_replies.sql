-- The successful replies of an endpoint, with their bodies as JSON where they parse.
SELECT *, try_cast(body AS JSON) AS document,
    row_number() OVER (PARTITION BY request ORDER BY fetched_at DESC, reply_id DESC) = 1 AS is_newest
FROM api_replies
WHERE endpoint = $1 AND http_status = 200
