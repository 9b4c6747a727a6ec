WITH lines AS (
    SELECT entity, disorder, count(*) AS value_count,
        regr_slope(percentage, year) AS slope, regr_intercept(percentage, year) AS intercept,
        unnest([max(year) + 1, max(year) + 2, max(year) + 3]) AS forecast_year
    FROM {{series_values}}
    GROUP BY entity, disorder
    HAVING count(*) >= 5
)
SELECT entity, disorder, forecast_year, intercept + slope * forecast_year AS forecast, value_count
FROM lines
