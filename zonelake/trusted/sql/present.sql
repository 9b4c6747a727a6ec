-- A cell, or null if it is one of the tokens for "no value".
CASE WHEN $1 NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN $1 END
