-- Every download as CSV: its header, its records as lists of cells, and its layout.
WITH texts AS (
    SELECT download_id, url, regexp_replace(try(decode(payload)), '^\x{FEFF}', '') AS content
    FROM downloads
), tokenized AS (
    SELECT download_id,
        regexp_extract_all(content || chr(10), '("([^"]|"")*")?[^,\n]*[,\n]') AS tokens
    FROM texts
), tokens AS (
    SELECT download_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM tokenized
), cells AS (
    SELECT download_id, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS cell,
        count(*) FILTER (suffix(token, chr(10))) OVER (
            PARTITION BY download_id ORDER BY token_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
    FROM tokens
), records AS (
    SELECT download_id, record_no,
        list(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            ORDER BY token_no) AS cells,
        bool_or(cell LIKE '"%' AND NOT regexp_full_match(cell, '"([^"]|"")*"')) AS is_open
    FROM cells
    GROUP BY download_id, record_no
    HAVING count(*) > 1 OR max(cell) <> ''
), files AS (
    SELECT download_id, list(cells ORDER BY record_no) AS all_records,
        bool_or(is_open) AS is_open, max(len(cells)) AS widest
    FROM records
    GROUP BY download_id
)
SELECT download_id, url, all_records[1] AS header, all_records[2:] AS records,
    CASE WHEN header IS NULL OR is_open OR widest > len(header) THEN 'unreadable'
        WHEN list_has_all(header, ['Entity', 'Code', 'Year']) THEN 'prevalence'
        WHEN list_has_all(header, ['Period', 'Start', 'End']) THEN 'therapy'
        ELSE 'rejected' END AS layout
FROM texts LEFT JOIN files USING (download_id)
