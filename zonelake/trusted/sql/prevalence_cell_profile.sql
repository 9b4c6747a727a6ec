WITH cells AS (
    SELECT source_file, measure, {{present(raw_cell)}} AS cell
    FROM prevalence_rows UNPIVOT INCLUDE NULLS (
        raw_cell FOR measure IN (COLUMNS(* EXCLUDE (source_file, entity, entity_code, year_text))))
), texts AS (
    SELECT *, {{normalized(cell)}} AS cell_text FROM cells
), numbers AS (
    SELECT *, {{number(cell_text)}} AS amount FROM texts
)
SELECT source_file, measure,
    count(*) AS cell_count,
    count(*) FILTER (cell IS NULL) AS missing_count,
    count(*) FILTER (cell IS NOT NULL AND amount IS NULL) AS unparsable_count,
    count(*) FILTER (amount < 0 OR amount > 100) AS out_of_range_count,
    min(amount) AS min_value,
    max(amount) AS max_value
FROM numbers
GROUP BY source_file, measure
