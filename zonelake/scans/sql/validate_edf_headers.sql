WITH fields AS (
    SELECT *, try(decode(payload[237:244])) AS records_text,
        trim(try(decode(payload[245:252]))) AS seconds_text,
        try(decode(payload[253:256])) AS signals_text
    FROM scan_files
    WHERE regexp_matches(file_path, '\.[eb]df$')
), headers AS (
    SELECT *, {{positive_integer(records_text)}} AS records,
        {{number(seconds_text)}} AS seconds,
        {{positive_integer(signals_text)}} AS n
    FROM fields
), signals AS (
    SELECT *, list_transform(
        list_transform(range(n), lambda i: try(decode(payload[257 + 216 * n + 8 * i:][:8]))),
        lambda field: {{positive_integer(field)}}) AS samples
    FROM headers
)
SELECT file_path,
    coalesce(seconds > 0 AND list_count(samples) = n AND octet_length(payload) >= 256 * (n + 1)
        + records * list_sum(samples) * if(suffix(file_path, '.bdf'), 3, 2), false) AS is_valid,
    CASE WHEN is_valid THEN list_max(samples) / seconds END AS sampling_rate,
    CASE WHEN is_valid THEN n::INTEGER END AS channel_count,
    (records * list_max(samples) - 1) / sampling_rate AS duration_sec,
    CASE WHEN records IS NULL THEN 'the record count is not a positive integer'
        WHEN coalesce(seconds, 0) <= 0 THEN 'the record duration is not a positive number'
        WHEN n IS NULL THEN 'the signal count is not a positive integer'
        WHEN list_count(samples) < n THEN 'a signal has no positive sample count'
        WHEN NOT is_valid THEN 'the file is cut off' END AS error_msg
FROM signals
