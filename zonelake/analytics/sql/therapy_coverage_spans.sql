WITH periods AS (
    SELECT * FROM {{clean_therapy}} WHERE state_name IS NOT NULL
), days AS (
    SELECT DISTINCT state_name,
        unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM periods
), runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY state_name ORDER BY day)::INTEGER AS run
    FROM days
), spans AS (
    SELECT state_name, min(day) AS span_start, max(day) AS span_end FROM runs GROUP BY state_name, run
)
SELECT state_name, span_start, span_end, count(*) AS survey_rows,
    (span_start - lag(span_end) OVER (PARTITION BY state_name ORDER BY span_start) - 1)::INTEGER
        AS gap_days_before
FROM spans JOIN periods USING (state_name)
WHERE start_date BETWEEN span_start AND span_end
GROUP BY state_name, span_start, span_end
