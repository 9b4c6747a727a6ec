WITH records AS {{distinct_records(prevalence_rows)}}
SELECT * FROM {{typed_prevalence(records)}}
