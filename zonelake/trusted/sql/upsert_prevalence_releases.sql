SELECT entity, year, * EXCLUDE (entity, year),
    count(DISTINCT source_file) OVER (PARTITION BY entity, year) AS release_count
FROM {{clean_prevalence}}
WHERE entity IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY entity, year
    ORDER BY regexp_extract(source_file, '(\d{8}_\d{6})\.csv$', 1) DESC, source_file DESC,
        alcohol_use_disorders DESC, drug_use_disorders DESC, depressive_disorders DESC,
        bipolar_disorder DESC, anxiety_disorders DESC, eating_disorders DESC, schizophrenia DESC,
        total_percentage DESC, unemployment DESC, suicide_deaths_rate DESC, entity_code DESC) = 1
