-- The raw rooms without line breaks.
SELECT record_id, regexp_replace(COLUMNS(* EXCLUDE (record_id, run_id)), '[\r\n]', '', 'g')
FROM room_headers
