WITH trusted AS {{clean_prevalence}}
SELECT source_file, entity, entity_code, year, disorder, percentage,
    total_percentage, unemployment, suicide_deaths_rate
FROM {{unpivoted(trusted)}}
