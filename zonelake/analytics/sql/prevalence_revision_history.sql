WITH releases AS (
    SELECT entity, year, disorder, source_file, max(percentage) AS percentage,
        regexp_extract(source_file, '(\d{8}_\d{6})\.csv$', 1) AS stamp
    FROM {{publish_prevalence_by_disorder}}
    WHERE entity IS NOT NULL AND year IS NOT NULL AND percentage IS NOT NULL
    GROUP BY entity, year, disorder, source_file
), revisions AS (
    SELECT * FROM releases
    QUALIFY percentage IS DISTINCT FROM
        lag(percentage) OVER (PARTITION BY entity, year, disorder ORDER BY stamp, source_file)
)
SELECT entity, year, disorder, (row_number() OVER figure)::INTEGER AS version_no, percentage,
    source_file AS from_file, lead(source_file) OVER figure AS until_file
FROM revisions
WINDOW figure AS (PARTITION BY entity, year, disorder ORDER BY stamp, source_file)
