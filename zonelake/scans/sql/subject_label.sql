-- The letters and digits after the first 'sub-' of a path's file name.
regexp_extract(string_split($1, '/')[-1], 'sub-([A-Za-z0-9]*)', 1)
