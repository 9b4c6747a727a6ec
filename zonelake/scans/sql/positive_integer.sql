CASE WHEN regexp_full_match($1, ' *\+?\d+ *') THEN nullif(try_cast($1 AS BIGINT), 0) END
