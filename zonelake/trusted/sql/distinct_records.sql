-- The records of a raw CSV feed with null tokens blanked, each once per file.
SELECT DISTINCT source_file, {{present(COLUMNS(* EXCLUDE source_file))}} FROM $1
