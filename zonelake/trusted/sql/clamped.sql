-- A percentage held to 0..100.
CASE WHEN $1 < 0 THEN 0 WHEN $1 > 100 THEN 100 ELSE $1 END
