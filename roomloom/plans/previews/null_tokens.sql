-- The raw rooms with blanks and null markers as null.
SELECT record_id,
    nullif(regexp_replace(COLUMNS(* EXCLUDE (record_id, run_id)), '^ *(\(null\))? *$', ''), '')
FROM room_headers
