-- The raw columns other than identifiers without reserved characters.
SELECT record_id,
    regexp_replace(COLUMNS(* EXCLUDE (record_id, run_id, functionroomid, abbreviation)),
    '\\(\\*)|[{}\[\]|;<>?/^]', '\1', 'g')
FROM room_headers
