WITH named AS (
    SELECT 'country' AS place_kind, entity AS place, source_file FROM {{clean_prevalence}}
    UNION ALL
    SELECT 'state', state_name, source_file FROM {{clean_therapy}}
)
SELECT place_kind, place, count(*) AS row_count, count(DISTINCT source_file) AS file_count
FROM named ANTI JOIN places USING (place_kind, place)
WHERE place IS NOT NULL
GROUP BY place_kind, place
