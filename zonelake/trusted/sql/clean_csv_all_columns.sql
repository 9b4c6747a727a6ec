WITH numbered AS (
    SELECT download_id, layout, header,
        unnest(records) AS raw, generate_subscripts(records, 1) AS record_no
    FROM {{csv_downloads}}
    WHERE layout IN ('prevalence', 'therapy')
), firsts AS (
    SELECT download_id, layout, header, cells, min(record_no) AS record_no
    FROM (
        SELECT *,
            list_transform(list_resize(raw, len(header)), lambda cell: {{present(cell)}}) AS cells
        FROM numbered)
    GROUP BY ALL
), raw_cells AS (
    SELECT *, unnest(cells) AS raw, generate_subscripts(cells, 1)::INTEGER AS column_no FROM firsts
), named AS (
    SELECT download_id, layout, record_no, column_no, header[column_no] AS column_name,
        if(list_position(header, header[column_no]) = column_no, layout || ' ' || header[column_no], '')
            AS field,
        {{normalized(raw)}} AS cell
    FROM raw_cells
), parsed AS (
    SELECT *, {{number(cell)}} AS number,
        field IN ('therapy Start', 'therapy End') AS is_date,
        field IN ('prevalence TotalPercentageOfPopulation', 'therapy NoTherapy', 'therapy Therapy',
            'therapy Medication') AS is_percentage,
        regexp_full_match(field, 'prevalence ((AlcoholUse|DrugUse|Depressive|Anxiety|Eating)Disorders'
            || '|BipolarDisorder|Schizophrenia|Unemployment|SuicideDeathsRate)') AS is_number,
        field = 'prevalence Year' AS is_year
    FROM named
), typed AS (
    SELECT download_id, layout, record_no, column_no, column_name, field,
        CASE WHEN NOT (is_date OR is_percentage OR is_number OR is_year) THEN cell END AS text_value,
        CASE WHEN is_number THEN number
            WHEN is_percentage THEN {{clamped(number)}}
            WHEN is_year AND number = floor(number) THEN try_cast(number AS INTEGER)
        END AS number_value,
        CASE WHEN is_date THEN {{calendar_date(cell)}} END AS date_value
    FROM parsed
)
SELECT * EXCLUDE field FROM typed
WINDOW record AS (PARTITION BY download_id, record_no)
QUALIFY count(text_value) FILTER (field = 'prevalence Code') OVER record > 0
    OR count(number_value) FILTER (field = 'prevalence Year') OVER record > 0
    OR max(date_value) FILTER (field = 'therapy End') OVER record
        >= max(date_value) FILTER (field = 'therapy Start') OVER record
