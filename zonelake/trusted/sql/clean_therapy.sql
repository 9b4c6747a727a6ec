WITH records AS {{distinct_records(therapy_rows)}}
SELECT * FROM {{typed_therapy(records)}}
