-- The cleansed text of every room record, a row per column other than its keys.
SELECT record_id, run_id, propertycode, functionroomid, column_name, text
FROM cleanse_rooms UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (COLUMNS(* EXCLUDE (record_id, run_id, propertycode, functionroomid)))
)
