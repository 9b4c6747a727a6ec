SELECT disorder, year,
    row_number() OVER (
        PARTITION BY disorder, year ORDER BY percentage DESC, entity)::INTEGER AS list_pos,
    entity, percentage
FROM {{series_values}}
WHERE entity_code IS NOT NULL
QUALIFY list_pos <= 10
