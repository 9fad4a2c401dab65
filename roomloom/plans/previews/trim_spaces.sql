-- The raw rooms without outer spaces.
SELECT record_id, trim(COLUMNS(* EXCLUDE (record_id, run_id)), ' ') FROM room_headers
