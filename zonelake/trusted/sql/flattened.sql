-- The strings of a JSON array or object in document order; any other text as it is.
CASE WHEN try(json_type($1)) IN ('ARRAY', 'OBJECT') THEN (
    SELECT coalesce(string_agg(node.atom ->> '$', ' ' ORDER BY node.id), '')
    FROM json_tree(try_cast($1 AS JSON)) AS node
    WHERE node.type = 'VARCHAR'
) ELSE coalesce($1, '') END
