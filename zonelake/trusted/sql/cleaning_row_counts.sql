WITH counts(source_table, raw_rows, distinct_rows, usable_rows, clean_rows) AS (
    SELECT 'prevalence_rows', count(*),
        (SELECT count(*) FROM {{distinct_records(prevalence_rows)}}), NULL,
        (SELECT count(*) FROM {{clean_prevalence}})
    FROM prevalence_rows
    UNION ALL
    SELECT 'therapy_rows', count(*),
        (SELECT count(*) FROM {{distinct_records(therapy_rows)}}), NULL,
        (SELECT count(*) FROM {{clean_therapy}})
    FROM therapy_rows
    UNION ALL
    SELECT 'pmc_articles', count(*), NULL, count(pmc_id || abstract),
        (SELECT count(*) FROM {{clean_pmc_articles}})
    FROM pmc_articles
    UNION ALL
    SELECT 'scholar_papers', count(*), NULL, count(paper_id || abstract),
        (SELECT count(*) FROM {{clean_scholar_papers}})
    FROM scholar_papers
    UNION ALL
    SELECT 'dataset_records', count(*), NULL,
        (SELECT count(*) FROM {{taggable_records}}),
        (SELECT count(*) FROM {{tag_datasets}})
    FROM dataset_records
)
SELECT source_table, raw_rows,
    coalesce(distinct_rows - clean_rows, raw_rows - usable_rows) AS rejected_rows,
    coalesce(raw_rows - distinct_rows, usable_rows - clean_rows) AS repeated_rows,
    clean_rows
FROM counts
