WITH planned AS (
    SELECT *, 'https://scans.example/' || dataset_id || '/main/' || repo_path AS url
    FROM (
        SELECT * FROM {{plan_dataset_downloads}}
        UNION SELECT * FROM {{resume_dataset_downloads}}
        UNION SELECT * FROM {{plan_companion_downloads}})
), fetches AS (
    SELECT url, count(*) AS fetch_count, max(fetched_at) AS last_fetched_at
    FROM (SELECT url, fetched_at FROM downloads UNION ALL SELECT url, modified_at FROM matlab_files)
    GROUP BY url
)
SELECT planned.*,
    CASE WHEN fetches.fetch_count > 0 THEN 'fetched' WHEN {{is_fetched}} THEN 'stored'
        ELSE 'pending' END AS status,
    coalesce(fetches.fetch_count, 0) AS fetch_count, last_fetched_at
FROM planned LEFT JOIN fetches USING (url)
