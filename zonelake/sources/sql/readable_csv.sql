-- The readable CSV downloads, each with the header name that dates its records.
SELECT *, coalesce(
    list_filter(['Year', 'Period', 'Start', 'End'], lambda name: name IN header)[1],
    'none') AS year_source
FROM {{csv_downloads}}
WHERE layout <> 'unreadable'
