WITH newest AS (
    SELECT * FROM pmc_articles
    WHERE pmc_id IS NOT NULL AND abstract IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trim(pmc_id, ' ')
        ORDER BY regexp_extract(file_path, '(\d{8}_\d{6})\.json$', 1) DESC, file_path DESC) = 1
), flat AS (
    SELECT *, {{flattened(title)}} AS flat_title, {{flattened(abstract)}} AS flat_abstract
    FROM newest
)
SELECT trim(pmc_id, ' ') AS paper_id,
    {{normalized(flat_title)}} AS title,
    {{normalized(flat_abstract)}} AS abstract,
    try_cast(regexp_extract(year_text, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS year,
    coalesce(list_aggregate(disorders_found, 'string_agg', ', '), '') AS disorders
FROM flat
