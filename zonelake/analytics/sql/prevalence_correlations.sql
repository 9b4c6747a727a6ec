SELECT entity, measure, count(*) AS pair_count,
    CASE WHEN count(DISTINCT amount) > 1 AND count(DISTINCT unemployment) > 1
        THEN corr(amount, unemployment) END AS correlation
FROM {{upsert_prevalence_releases}} UNPIVOT (amount FOR measure IN (
    alcohol_use_disorders, drug_use_disorders, depressive_disorders, bipolar_disorder,
    anxiety_disorders, eating_disorders, schizophrenia, suicide_deaths_rate))
WHERE unemployment IS NOT NULL
GROUP BY entity, measure
HAVING count(*) >= 3
