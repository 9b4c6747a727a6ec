-- The distinct prevalence records of a relation, normalised, typed and filtered.
WITH texts AS (
    SELECT source_file, {{normalized(COLUMNS(* EXCLUDE source_file))}} FROM $1
), numbers AS (
    SELECT source_file, entity, entity_code,
        {{number(COLUMNS(* EXCLUDE (source_file, entity, entity_code)))}}
    FROM texts
)
SELECT source_file, entity, entity_code,
    CASE WHEN year_text = floor(year_text) THEN try_cast(year_text AS INTEGER) END AS year,
    * EXCLUDE (source_file, entity, entity_code, year_text)
        REPLACE ({{clamped(total_percentage)}} AS total_percentage)
FROM numbers
WHERE entity_code IS NOT NULL OR year IS NOT NULL
