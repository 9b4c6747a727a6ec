-- A cell as a date: month first, else day first, else year first.
CASE WHEN regexp_full_match($1, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?') THEN coalesce(
    try_strptime($1, '%m/%d/%Y'), try_strptime($1, '%d/%m/%Y'), try_strptime($1, '%Y-%m-%d')
)::DATE END
