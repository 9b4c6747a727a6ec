SELECT source_file, entity, year, coalesce(any_value(continent), 'Unknown') AS continent,
    coalesce(sum(suicide_deaths_rate), 0) AS total_suicide_deaths_rate,
    avg(COLUMNS('.*disorders?$|schizophrenia|total_percentage|unemployment')) AS "\0_mean",
    count(*) AS record_count
FROM {{clean_prevalence}} LEFT JOIN places ON place = entity AND place_kind = 'country'
WHERE entity IS NOT NULL AND year IS NOT NULL
GROUP BY source_file, entity, year
