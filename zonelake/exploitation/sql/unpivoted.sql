-- The seven disorder columns of a relation as `disorder` and `percentage`.
SELECT * REPLACE (replace(disorder, '_', '') AS disorder)
FROM $1 UNPIVOT INCLUDE NULLS (percentage FOR disorder IN (
    alcohol_use_disorders, drug_use_disorders, depressive_disorders, bipolar_disorder,
    anxiety_disorders, eating_disorders, schizophrenia))
