WITH articles AS (
    SELECT *, regexp_split_to_array(disorders, ',[\t-\r ]*') AS disorder_array
    FROM {{all_articles}}
)
SELECT *, nullif(lower(trim(unnest(disorder_array), ' ')), '') AS disorder FROM articles
