-- DuckDB has no NFKC. This covers full-width ASCII, wide spaces, the fi ligature and the TM sign.
array_to_string(
    list_transform(string_split($1, ''), lambda letter: CASE
        WHEN unicode(letter) BETWEEN 65281 AND 65374 THEN chr(unicode(letter) - 65248)
        WHEN unicode(letter) IN (160, 12288) OR unicode(letter) BETWEEN 8192 AND 8202 THEN ' '
        WHEN unicode(letter) = 64257 THEN 'fi'
        WHEN unicode(letter) = 8482 THEN 'TM'
        ELSE letter END),
    '')
