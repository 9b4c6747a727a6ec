-- The UTC date of a time in epoch seconds.
DATE '1970-01-01' + floor(floor($1) / 86400)::INTEGER
