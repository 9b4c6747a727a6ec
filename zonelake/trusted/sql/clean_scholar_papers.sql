WITH newest AS (
    SELECT * FROM {{paper_sightings}}
    QUALIFY row_number() OVER (
        PARTITION BY paper_id
        ORDER BY stamp DESC, file_path DESC, abstract DESC, title DESC NULLS LAST,
            authors DESC NULLS LAST, publication_date DESC NULLS LAST) = 1
), flat AS (
    SELECT *, {{flattened(title)}} AS flat_title, {{flattened(abstract)}} AS flat_abstract
    FROM newest
)
SELECT paper_id,
    {{normalized(flat_title)}} AS title,
    authors,
    {{normalized(flat_abstract)}} AS abstract,
    try_cast(regexp_extract(publication_date[:4], '^ *([+-]?\d+) *$', 1) AS INTEGER) AS year,
    keyword AS disorders
FROM flat
