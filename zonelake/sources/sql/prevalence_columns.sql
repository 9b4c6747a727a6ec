-- The cells of prevalence records, taken by header name.
SELECT download_id,
    cells[list_position(header, 'Entity')] AS entity,
    cells[list_position(header, 'Code')] AS entity_code,
    cells[list_position(header, 'Year')] AS year_text,
    cells[list_position(header, 'AlcoholUseDisorders')] AS alcohol_use_disorders,
    cells[list_position(header, 'DrugUseDisorders')] AS drug_use_disorders,
    cells[list_position(header, 'DepressiveDisorders')] AS depressive_disorders,
    cells[list_position(header, 'BipolarDisorder')] AS bipolar_disorder,
    cells[list_position(header, 'AnxietyDisorders')] AS anxiety_disorders,
    cells[list_position(header, 'EatingDisorders')] AS eating_disorders,
    cells[list_position(header, 'Schizophrenia')] AS schizophrenia,
    cells[list_position(header, 'TotalPercentageOfPopulation')] AS total_percentage,
    cells[list_position(header, 'Unemployment')] AS unemployment,
    cells[list_position(header, 'SuicideDeathsRate')] AS suicide_deaths_rate
FROM $1
WHERE layout = 'prevalence'
