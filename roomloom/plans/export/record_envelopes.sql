-- The staging columns of every room record, with a place for the document.
SELECT record_id, run_id, 'F' AS JSON_TYPE, coalesce(p.sync_type, 'Unknown') AS SYNC_TYPE,
    propertycode AS PROPERTY_CODE, functionroomid AS JSON_ID, NULL AS JSON_CONTENT,
    'PENDING' AS STATUS, 'aws glue fr job' AS CREATE_ID, 'aws glue fr job' AS UPDATE_ID,
    coalesce(p.uuid, 'Unknown') AS UUID
FROM cleanse_rooms
LEFT JOIN run_parameters p USING (run_id, propertycode)
