WITH numbered AS (
    SELECT *, row_number() OVER () AS row_no FROM {{clean_therapy}} WHERE state_name IS NOT NULL
), days AS (
    SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day FROM numbered
)
SELECT state_name, year(day)::INTEGER AS year, count(DISTINCT row_no) AS survey_rows,
    avg(no_therapy) AS no_therapy_mean, avg(therapy) AS therapy_mean,
    avg(medication) AS medication_mean
FROM days
GROUP BY state_name, year
