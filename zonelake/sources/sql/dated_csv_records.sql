-- Every record of a readable CSV download, with its year if it has one.
WITH records AS (
    SELECT download_id, header, year_source, unnest(records) AS record,
        generate_subscripts(records, 1)::INTEGER AS record_no
    FROM {{readable_csv}}
), raw_cells AS (
    SELECT *, record[list_position(header, year_source)] AS raw_cell FROM records
), cells AS (
    SELECT *, {{normalized(raw_cell)}} AS cell FROM raw_cells
)
SELECT download_id, record_no, header, record, {{number(cell)}} AS amount,
    CASE year_source
        WHEN 'Year' THEN CASE WHEN amount = floor(amount) THEN try_cast(amount AS INTEGER) END
        WHEN 'Period' THEN try_cast(regexp_extract(cell, '\d{4}') AS INTEGER)
        ELSE year({{calendar_date(cell)}})::INTEGER END AS year
FROM cells
