WITH located AS (
    SELECT *, coalesce(continent, 'Unknown') AS area
    FROM {{series_values}} LEFT JOIN places ON place = entity AND place_kind = 'country'
)
SELECT disorder, coalesce(area, 'All') AS continent, coalesce(year::VARCHAR, 'All') AS year_label,
    count(*) AS value_count, count(DISTINCT entity) AS entity_count,
    avg(percentage) AS mean_percentage, min(percentage) AS min_percentage,
    max(percentage) AS max_percentage
FROM located
GROUP BY disorder, CUBE (area, year)
