WITH texts AS (
    SELECT file_path, try(decode(payload)) AS content FROM scan_files WHERE suffix(file_path, '.vhdr')
), settings AS (
    SELECT file_path,
        regexp_extract_all(content, '(?m)^DataFile=([^\r\n]*)', 1)[1] AS data_file,
        regexp_extract(content, '(?m)^BinaryFormat=([^\r\n]*)', 1) AS binary_format,
        regexp_extract(content, '(?m)^NumberOfChannels=([^\r\n]*)', 1) AS channels_text,
        trim(regexp_extract(content, '(?m)^SamplingInterval=([^\r\n]*)', 1)) AS interval_text
    FROM texts
), paired AS (
    SELECT settings.file_path, samples.file_path AS data_path, samples.size_bytes,
        MAP {'INT_16': 2, 'INT_32': 4, 'IEEE_FLOAT_32': 4}[binary_format] AS value_bytes,
        {{positive_integer(channels_text)}} AS channels,
        {{number(interval_text)}} AS micros
    FROM settings LEFT JOIN scan_files AS samples
        ON regexp_extract(samples.file_path, '^.*/') = regexp_extract(settings.file_path, '^.*/')
        AND regexp_extract_all(samples.file_path, '/[^/_]*_([^/]*)_\d{8}_\d{6}\.eeg$', 1)[1]
            = data_file
    QUALIFY row_number() OVER (PARTITION BY settings.file_path ORDER BY data_path DESC) = 1
), judged AS (
    SELECT *, CASE WHEN data_path IS NULL THEN 'the sample file is not landed'
        WHEN value_bytes IS NULL THEN 'BinaryFormat is not supported'
        WHEN channels IS NULL THEN 'NumberOfChannels is not a positive integer'
        WHEN coalesce(micros, 0) <= 0 THEN 'SamplingInterval is not a positive number'
        WHEN size_bytes = 0 OR size_bytes % (channels * value_bytes) <> 0
            THEN 'the sample file is empty or cut off' END AS error_msg
    FROM paired
)
SELECT file_path, data_path, error_msg IS NULL AS is_valid,
    CASE WHEN is_valid THEN 1000000 / micros END AS sampling_rate,
    CASE WHEN is_valid THEN channels::INTEGER END AS channel_count,
    (size_bytes / (channels * value_bytes) - 1) / sampling_rate AS duration_sec,
    error_msg
FROM judged
