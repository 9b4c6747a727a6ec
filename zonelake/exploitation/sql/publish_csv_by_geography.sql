WITH records AS (
    SELECT *, list_filter(['State', 'Entity', 'Code'], lambda name: name IN header)[1] AS named_by,
        nullif(record[list_position(header, named_by)], '') AS raw_place
    FROM {{dated_csv_records}}
    WHERE year IS NOT NULL
), placed AS (
    SELECT *, {{normalized(raw_place)}} AS place,
        if(named_by = 'State', 'state', 'country') AS place_kind
    FROM records
)
SELECT coalesce(continent, 'Unknown') AS continent, year, download_id, record_no, place,
    header, record AS cells
FROM placed LEFT JOIN places USING (place, place_kind)
