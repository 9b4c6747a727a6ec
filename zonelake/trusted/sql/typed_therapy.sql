-- The distinct therapy records of a relation, normalised, typed and filtered.
WITH texts AS (
    SELECT source_file, {{normalized(COLUMNS(* EXCLUDE source_file))}} FROM $1
), typed AS (
    SELECT source_file, state_name, period_text,
        {{calendar_date(start_text)}} AS start_date,
        {{calendar_date(end_text)}} AS end_date,
        {{number(COLUMNS('therapy|medication'))}}
    FROM texts
)
SELECT source_file, state_name, period_text, start_date, end_date,
    {{clamped(COLUMNS('therapy|medication'))}}
FROM typed
WHERE end_date >= start_date
