SELECT coalesce(continent, 'Unknown') AS continent,
    regexp_extract(period_text, '\d{4}')::INTEGER AS year, trusted.*
FROM {{clean_therapy}} AS trusted LEFT JOIN places ON place = state_name AND place_kind = 'state'
WHERE regexp_matches(period_text, '\d{4}')
