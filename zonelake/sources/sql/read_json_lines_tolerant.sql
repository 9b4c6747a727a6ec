WITH files AS (
    SELECT download_id, string_split(try(decode(payload)), chr(10)) AS lines
    FROM downloads
    WHERE suffix(url, '.jsonl')
), lines AS (
    SELECT download_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM files
), judged AS (
    SELECT *, try_cast(line AS JSON) AS paper, coalesce(json_type(paper) = 'OBJECT', false) AS is_good
    FROM lines
    WHERE NOT regexp_full_match(line, '[\t-\r ]*')
)
SELECT download_id, line_no, paper ->> 'paperId' AS paper_id, paper ->> 'title' AS title,
    paper ->> 'authors' AS authors, try_cast(paper ->> 'year' AS INTEGER) AS year,
    bool_and(is_good) OVER (PARTITION BY download_id ORDER BY line_no) AS before_first_error
FROM judged
QUALIFY is_good
