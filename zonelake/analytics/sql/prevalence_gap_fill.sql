WITH points AS {{series_values}},
grid AS (
    SELECT entity, disorder, unnest(generate_series(min(year), max(year)))::INTEGER AS year
    FROM points
    GROUP BY entity, disorder
)
SELECT grid.*,
    CASE WHEN low.year = high.year THEN low.percentage ELSE low.percentage
        + (high.percentage - low.percentage) * (grid.year - low.year) / (high.year - low.year)
        END AS percentage,
    low.year <> high.year AS is_filled
FROM grid
ASOF JOIN points AS low
    ON low.entity = grid.entity AND low.disorder = grid.disorder AND low.year <= grid.year
ASOF JOIN points AS high
    ON high.entity = grid.entity AND high.disorder = grid.disorder AND high.year >= grid.year
