SELECT download_id, year_source, len(records) AS record_count, count(year) AS dated_count,
    list_sort(list_distinct(list(year))) AS years, count(year) > 0 AS publishable
FROM {{readable_csv}} LEFT JOIN {{dated_csv_records}} USING (download_id)
GROUP BY download_id, year_source, record_count
